WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY respondent) AS rn FROM survey_responses
)
SELECT respondent, hobby, open_source, country, student, employment, education, major, org_size,
       dev_roles, years_coding, years_coding_pro, job_satisfaction, career_satisfaction, languages,
       currency, salary, salary_type, currency_symbol
FROM ranked WHERE rn = 1
