-- Qualification band of every distinct application.
WITH a AS (
    SELECT DISTINCT ID_ENVO_CRRO, CASE WHEN isnan(score) THEN NULL ELSE score END AS score FROM applications
)
SELECT ID_ENVO_CRRO, score,
    CASE WHEN score >= 0.75 THEN 'Apply Altamente Qualificado'
         WHEN score >= 0.65 THEN 'Apply Minimamente Qualificado'
         WHEN score < 0.65 THEN 'Apply Não-Qualificado' END AS apply_quali
FROM a
