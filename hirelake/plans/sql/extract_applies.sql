-- Distinct applications of every day with the applicant's plan name and price.
WITH a AS (SELECT DISTINCT * FROM applications)
SELECT a.ID_ENVO_CRRO, a.DT_ENVO_CRRO AS apply_datetime, a.ID_USRO AS usr_id, a.ID_VAGA AS vag_id,
       a.ID_ORGM_ENVO_CRRO, p.DS_PLNO AS user_plan,
       CASE WHEN isnan(p.VL_PLNO) THEN NULL ELSE p.VL_PLNO END AS user_plan_price,
       a.ID_DSPO_ENVO_CRRO, CASE WHEN isnan(a.score) THEN NULL ELSE a.score END AS score,
       CAST(a.DT_ENVO_CRRO AS DATE) AS apply_date,
       year(a.DT_ENVO_CRRO)::INTEGER AS year, month(a.DT_ENVO_CRRO)::INTEGER AS month, day(a.DT_ENVO_CRRO)::INTEGER AS day
FROM a LEFT JOIN plans p ON p.ID_SJT_PLNO_ASSA_USRO = a.ID_SJT_PLNO_ASSA_USRO
