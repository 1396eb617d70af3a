-- Successful job-search requests with a body, every arrival day.
SELECT * FROM request_logs
WHERE engine = 'jobsearch-api' AND uri = '/1.0/search/jobs' AND status = '200' AND request_body IS NOT NULL
