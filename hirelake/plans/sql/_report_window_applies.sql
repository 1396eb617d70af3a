-- uses: _report_calendar, enrich_applies
-- Enriched applications dated in the report window, with their quality band.
SELECT *, apply_date AS dt,
    CASE WHEN score >= 0.75 THEN 'Apply Altamente Qualificado'
         WHEN score >= 0.65 THEN 'Apply Minimamente Qualificado'
         WHEN score < 0.65 THEN 'Apply Não-Qualificado' END AS apply_quali
FROM enrich_applies WHERE apply_date IN (SELECT d FROM _report_calendar)
