"""Registry of the lake datasets: layer, name, dating column and declared schema.

A declared schema is what a reader gets for a dataset or a day without rows.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

from hirelake.sources.lake import Dataset

_APPLY = (
    "ID_ENVO_CRRO bigint, apply_datetime timestamp_ntz, usr_id bigint, vag_id bigint, ID_ORGM_ENVO_CRRO bigint, "
    "user_plan string, user_plan_price double, ID_DSPO_ENVO_CRRO bigint, score double, apply_date date"
)
_ATTEMPT = (
    "ID_EVE_METRICAS_CANDIDATURA bigint, apply_attempt_datetime timestamp_ntz, usr_id bigint, vag_id bigint, "
    "ID_ORGM_ENVO_CRRO bigint, user_plan string, user_plan_price double, ID_DSPO_ENVO_CRRO bigint, "
    "apply_score double, apply_attempt_date date"
)
_CONTACT = (
    "f_contatos_id bigint, usr_id bigint, vag_id bigint, emp_id bigint, recrutador_id bigint, "
    "dim_tipo_contato_id bigint, cur_id bigint, contact_date date"
)
_POSTING = "vag_id bigint, emp_id bigint, job_posting_date date, organizacao_inclusao string"
_ACTIVE_JOB = (
    "vag_id bigint, organizacao_inclusao string, dim_data_id_entrada bigint, dim_data_id_ativacao bigint, "
    "job_active_date date, data_entrada date, data_ativacao date"
)
_JOB_SEARCH = (
    "usr_id bigint, is_subscriber boolean, jobids string, is_pja int, search_datetime timestamp_ntz, "
    "query_classification string, keywords string, filters string, origin string, browser_device string, "
    "search_date date"
)
_CV_SEARCH = (
    "search_datetime timestamp_ntz, origin string, recruiter_id bigint, emp_id bigint, emp_plans array<string>, "
    "emp_plan_ids array<string>, keywords string, has_filters int, filters string, num_cvs int, "
    "cv_ids array<string>, usr_ids array<string>, usr_standoutLevel_ids array<string>, search_date date"
)
_RANK = (
    "request_id bigint, standout_datetime timestamp_ntz, daystamp string, origin string, job_id string, "
    "user_id string, profile_id string, paying_position string, non_paying_position string, score string, "
    "position_100 string, position_200 string, position_300 string, position_400 string, label string, "
    "total_cvs string, job_ids_error array<string>, erro_ids array<string>, standout_date date"
)
_PARTS = "year int, month int, day int"
_JOB_FILTERS = (
    "city_id string, contract_type_id string, exclude_aggregator string, hierarchical_level_id string, "
    "is_premium_job_ad string, ppd_profile_id string, professional_area_id string, recency_in_days string, "
    "region_id string, salary_range_id string, segment_id string, state_id string, work_model string"
)
_CV_FILTERS = (
    "age_id string, city_id string, country_id string, disability_profile_id string, filter_query string, "
    "gender string, geolocation string, hierarchical_level_id string, is_employed string, languages string, "
    "professional_area_id string, profile_id string, region_id string, salary_range_id string, state_id string, "
    "updated_date string, zone string"
)

RAW_APPLIES = Dataset("raw", "applies", "apply_date", f"{_APPLY}, {_PARTS}")
RAW_APPLY_ATTEMPTS = Dataset("raw", "apply-attempts", "apply_attempt_date", f"{_ATTEMPT}, {_PARTS}")
RAW_CONTACTS = Dataset("raw", "contacts", "contact_date", f"{_CONTACT}, {_PARTS}")
RAW_JOB_POSTINGS = Dataset("raw", "job-postings", "job_posting_date", f"{_POSTING}, {_PARTS}")
RAW_ACTIVE_JOBS = Dataset("raw", "active-jobs", "job_active_date", f"{_ACTIVE_JOB}, {_PARTS}")
RAW_JOB_SEARCHES = Dataset(
    "raw", "job-organic-logged-searches", "search_date", f"{_JOB_SEARCH}, {_PARTS}, aux_id bigint"
)
RAW_CV_SEARCHES = Dataset("raw", "cv-organic-logged-searches", "search_date", f"{_CV_SEARCH}, {_PARTS}, aux_id bigint")
RAW_RANK_POSITIONS = Dataset("raw", "standout", "standout_date", f"{_RANK}, {_PARTS}, aux_id bigint")
RAW_SERVICE_HEALTH = Dataset(
    "raw", "logs-health-check", "log_date",
    f"log_date date, channel string, status_label string, status_hit bigint, {_PARTS}",
)

ENRICHED_APPLIES = Dataset(
    "enriched", "applies", "apply_date",
    f"{_APPLY}, {_PARTS}, report_channel string, subscription string, apply_device_channel string",
)
ENRICHED_APPLY_ATTEMPTS = Dataset(
    "enriched", "apply-attempts", "apply_attempt_date",
    f"{_ATTEMPT}, {_PARTS}, report_channel string, subscription string",
)
ENRICHED_CONTACTS = Dataset(
    "enriched", "contacts", "contact_date",
    f"{_CONTACT}, {_PARTS}, contact_type_id bigint, descricao string, origem string, user_plan_price double, "
    "user_plan string, subscription string",
)
ENRICHED_JOB_SEARCHES = Dataset(
    "enriched", "job-organic-logged-searches", "search_date",
    f"{_JOB_SEARCH}, {_PARTS}, aux_id bigint, {_JOB_FILTERS}, keywords_norm string, keywords_stem string, "
    "join_date timestamp_ntz, plano_id bigint, user_plan string, user_plan_price double, subscription string, "
    "fl_paid_user int, query_classification_tags string",
)
ENRICHED_CV_SEARCHES = Dataset(
    "enriched", "cv-organic-logged-searches", "search_date",
    f"{_CV_SEARCH}, {_PARTS}, aux_id bigint, {_CV_FILTERS}, keywords_norm string, keywords_stem string",
)
MERGED_CONTACTS_APPLIES = Dataset(
    "merged", "contacts-applies", "contact_date",
    "f_contatos_id bigint, usr_id bigint, vag_id bigint, emp_id bigint, contact_date date, origem string, "
    "subscription string, ID_ENVO_CRRO bigint, apply_date date, report_channel string, "
    f"{_PARTS}",
)
MERGED_APPLIES_SEARCHES = Dataset(
    "merged", "applies-searches", "apply_date",
    "ID_ENVO_CRRO bigint, apply_datetime timestamp_ntz, usr_id bigint, vag_id bigint, search_datetime timestamp_ntz, "
    f"job_position int, keywords string, search_origin string, searches bigint, apply_date date, {_PARTS}",
)

RAW_LAYERS = [
    RAW_APPLIES, RAW_APPLY_ATTEMPTS, RAW_CONTACTS, RAW_JOB_SEARCHES, RAW_CV_SEARCHES, RAW_RANK_POSITIONS,
    RAW_SERVICE_HEALTH,
]
ENRICHED_LAYERS = [
    ENRICHED_APPLIES, ENRICHED_APPLY_ATTEMPTS, ENRICHED_CONTACTS, ENRICHED_JOB_SEARCHES, ENRICHED_CV_SEARCHES,
]
ALL_LAYERS = [*RAW_LAYERS, *ENRICHED_LAYERS, MERGED_CONTACTS_APPLIES]


def column_names(ds: Dataset) -> list[str]:
    """Column names of a dataset's declared schema, in order."""
    return [f.name for f in StructType.fromDDL(ds.schema).fields]
