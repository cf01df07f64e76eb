"""DuckDB reference queries for the lead jobs."""

_DATE_COLUMNS = "date_inq, application_create_date, application_submit_date, application_decision_date, enrolled_date"
_FLAG_EXPRS = """
started_classes AS class_starts,
(date_inq IS NOT NULL)::INT AS flag_inquiry,
(application_create_date IS NOT NULL)::INT AS flag_app_create,
(application_submit_date IS NOT NULL)::INT AS flag_app_submit,
(application_decision_date IS NOT NULL)::INT AS flag_app_decided,
(enrolled_date IS NOT NULL)::INT AS flag_enrolled
"""
_LATEST_LEADS_SUBQUERY = "(FROM leads QUALIFY row_number() OVER (PARTITION BY crm_reference_id ORDER BY exported_at DESC) = 1)"

LEAD_FUNNEL_EXPORT = f"SELECT crm_reference_id, program, student_type, exported_at, {_DATE_COLUMNS}, {_FLAG_EXPRS} FROM leads"

LEAD_FLAGS_UPSERT_STREAM = (
    f"SELECT crm_reference_id, exported_at, {_FLAG_EXPRS} FROM {_LATEST_LEADS_SUBQUERY}"
)

LEAD_STRICT_FUNNEL = f"""
SELECT program, stage, count(*) AS leads, count(dates[stage]) AS reached,
       count(*) FILTER (list_count(dates[1:stage]) = stage) AS reached_strict,
       reached_strict / nullif(count(*) FILTER (list_count(dates[1:stage - 1]) = stage - 1), 0) AS conversion
FROM (SELECT program, [{_DATE_COLUMNS}] AS dates, unnest([1, 2, 3, 4, 5]) AS stage FROM {_LATEST_LEADS_SUBQUERY})
GROUP BY program, stage
"""
