"""Default parameters of the jobs: labels, rule lists, time zone and calendars.

Every value here is a default for a function argument; callers may pass their own.
Output labels are Portuguese because the reports are read in Portuguese.
"""

from __future__ import annotations

import datetime as _dt

# Wall-clock zone of the warehouse timestamps and of the local log dates.
LOCAL_TIME_ZONE = "America/Sao_Paulo"

# Label for a NULL category in share tables.
UNDEFINED_CATEGORY = "Indefinido"

# Shares below this get no share or stats label in chart tables.
MIN_SHARE_LABEL = 0.03

# Portuguese month abbreviations, January to December.
MONTH_ABBREVIATIONS = ["Jan", "Fev", "Mar", "Abr", "Mai", "Jun", "Jul", "Ago", "Set", "Out", "Nov", "Dez"]

# Portuguese month names, January to December.
MONTH_NAMES = [
    "Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho",
    "Julho", "Agosto", "Setembro", "Outubro", "Novembro", "Dezembro",
]

# Day-type labels: weekend, holiday, working day.
WEEKEND_LABEL = "Fim de Semana"
HOLIDAY_LABEL = "Feriado"
WORKING_DAY_LABEL = "Dia Útil"

# National holidays inside the activity window of the report tables.
HOLIDAYS = [
    _dt.date.fromisoformat(d)
    for d in (
        "2022-10-12", "2022-11-02", "2022-11-15", "2022-12-25", "2023-01-01",
        "2023-02-20", "2023-02-21", "2023-04-07", "2023-04-21", "2023-05-01",
        "2023-06-08", "2023-09-07", "2023-10-12", "2023-11-02", "2023-11-15",
        "2023-12-25", "2024-01-01", "2024-02-12", "2024-02-13", "2024-03-29",
    )
]

# Period labels of year-over-year tables.
CURRENT_PERIOD_LABEL = "Atual"
YOY_PERIOD_LABEL = "YoY"
RECENT_PERIOD_LABEL = "3 Months"

# Report month and window sizes of the standard reports.
REPORT_YEAR = 2024
REPORT_MONTH = 3
REPORT_MONTHS_BACK = 5
REPORT_YEARS_BACK = 1
KEYWORD_MONTHS_BACK = 2
BACKFILL_MONTHS_BACK = 11
BACKFILL_YEARS_BACK = 2

# Candidate-side report channels.
CANDIDATE_CHANNELS = [
    "Busca de Vagas", "Sugestão de Vagas", "Sugestão Delivery",
    "Aviso de Vagas", "Vagas Similares", "Auto-Apply",
]

# Recruiter-side products.
RECRUITER_CHANNELS = ["Recrutamento Perfeito", "Vagas Gratis", "Triagem"]

# Contact types kept by the contacts report, matched as case-sensitive substrings.
ALLOWED_CONTACT_TYPES = [
    "Aba Contato - Deslogado",
    "Agendamento de entrevista",
    "Convite para vaga",
    "Envio de mensagem",
    "Impressão de curriculo",
    "Marcação",
    "Movimentação de Etapa",
    "Visualização dos dados de contato",
]

# Internal test companies left out of the contacts report.
BLOCKED_COMPANY_IDS = [5100001, 5100002]

# Request-log services and routes.
JOB_SEARCH_ENGINE = "jobsearch-api"
JOB_SEARCH_URI = "/1.0/search/jobs"
RELATED_SEARCH_URI = "/1.0/search/jobs/related-search"
AUTO_APPLY_URI = "/1.0/search/jobs/auto-apply"
JOB_ALERT_MARKER = "comm_jobalert"
CV_SEARCH_APP = "talentsearch-api"
CV_SEARCH_URI_SUFFIX = "/1.0/resumes/search"
DELIVERY_ENGINE = "recommendation-b2c-delivery"
CANDIDATE_RECS_ENGINE = "recommendation-b2c-api"
RECRUITER_RECS_ENGINE = "recommendation-b2b-api"
SIMILAR_JOBS_ENGINE = "similar-jobs"
SCORER_ENGINE = "recommendation-b2b-scorer"
TALENT_SEARCH_ENGINE = "talentsearch-api"
RANK_POSITION_ENGINE = "recommendation-b2b-cv-position"
RANK_POSITION_URI = "/cv_rank_position/"

# Organic job-search origins kept by the job-search extract.
JOB_SEARCH_ORIGINS = [
    "job-search-web", "ios_search", "android_search", "site_search", "area_candidate_search",
]

# Origin of logged recruiter CV searches.
CV_SEARCH_ORIGIN = "logged_search_site_prod"

# Delivery lists recognised in delivery URIs, in matching order.
DELIVERY_LISTS = ["sugestao_delivery_ativos", "sugestao_delivery_inativos", "aviso_de_vagas"]

# Filter keys widened into columns for job searches.
JOB_FILTER_KEYS = [
    "city_id", "contract_type_id", "exclude_aggregator", "hierarchical_level_id",
    "is_premium_job_ad", "ppd_profile_id", "professional_area_id", "recency_in_days",
    "region_id", "salary_range_id", "segment_id", "state_id", "work_model",
]

# Filter keys widened into columns for CV searches.
CV_FILTER_KEYS = [
    "age_id", "city_id", "country_id", "disability_profile_id", "filter_query", "gender",
    "geolocation", "hierarchical_level_id", "is_employed", "languages", "professional_area_id",
    "profile_id", "region_id", "salary_range_id", "state_id", "updated_date", "zone",
]

# Largest estimated size, in bytes, of a dimension that a join may broadcast.
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024

# Default number of top keyword stems per period.
TOP_KEYWORDS = 10
