-- Every contact event with the subscriptions valid at its instant (start inclusive, end exclusive).
SELECT e.ID_USRO, e.DT_CNTO, CAST(e.DT_CNTO AS DATE) AS contact_date, s.ID_PLNO, s.DT_INI_VGNA, s.DT_FIM_VGNA
FROM contact_events e
LEFT JOIN subscriptions s
  ON s.ID_USRO = e.ID_USRO AND s.DT_INI_VGNA <= e.DT_CNTO AND e.DT_CNTO < s.DT_FIM_VGNA
