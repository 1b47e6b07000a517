"""DuckDB reference queries for :mod:`starsift.plans.audits`."""

from starsift.plans import dataset_sql as data

REVIEW_DROP_REASONS = f"""
SELECT review_id, r.business_id,
       CASE WHEN b.business_id IS NULL THEN 'unknown_business'
            ELSE coalesce({data.DISQUALIFICATION_REASON}, 'no_income_row') END AS reason
FROM {data.REVIEWS} r LEFT JOIN businesses b USING (business_id)
WHERE review_id NOT IN (SELECT review_id FROM {data.STORED_REVIEWS})
"""

COUNTY_MATCH_AUDIT = f"""
WITH counties AS (
    SELECT code AS state, lower(county) AS county, count(DISTINCT zip_code) AS n_zips
    FROM zip_codes z JOIN {data.STATES} ON code = lower(z.state)
    WHERE county IS NOT NULL GROUP BY 1, 2
)
SELECT state, county, n_zips,
       count(DISTINCT area) FILTER (short_name = county) AS n_short,
       count(DISTINCT area) FILTER (full_name = county) AS n_full,
       max(avg_income) FILTER (short_name = county) AS income_short,
       max(avg_income) FILTER (full_name = county) AS income_full
FROM counties LEFT JOIN {data.AREAS} ON code = state GROUP BY ALL
"""

STALE_RESTAURANTS = f"""
SELECT business_id, {data.DISQUALIFICATION_REASON} AS reason, line_id,
       (SELECT count(DISTINCT review_id) FROM reviews r WHERE r.business_id = l.business_id)
           AS n_reviews
FROM {data.latest_per_key(data.BUSINESS_RECORDS, "business_id")} l
WHERE reason IS NOT NULL AND business_id IN (SELECT b_id FROM {data.RESTAURANTS})
"""

BUSINESS_TOTALS_CHECK = f"""
SELECT coalesce(b.business_id, r.business_id) AS business_id, b.business_id IS NOT NULL AS listed,
       review_count, b.stars, count(review_id) AS n_reviews,
       avg(r.stars) FILTER (r.stars BETWEEN 1 AND 5) AS avg_stars,
       count(review_id) - review_count AS count_gap
FROM businesses b FULL JOIN {data.REVIEWS} r ON b.business_id = r.business_id
WHERE coalesce(b.business_id, r.business_id) IS NOT NULL GROUP BY 1, 2, 3, 4
"""

REVIEWER_LINK_CHECK = f"""
SELECT review_id, r.user_id, date,
       CASE WHEN r.user_id IS NULL THEN 'no_user' WHEN u.user_id IS NULL THEN 'unknown_user'
            ELSE 'before_signup' END AS problem,
       (member_since - date)::INT AS days_early
FROM {data.REVIEWS} r LEFT JOIN reviewers u USING (user_id)
WHERE u.user_id IS NULL OR date < member_since
"""

LABEL_MATCH_AUDIT = f"""
WITH t AS (SELECT user_id, date, count(*) AS n FROM {data.TEXTS} GROUP BY ALL),
l AS (
    SELECT user_id, date, count(*) AS n, count(DISTINCT label) AS n_classes
    FROM {data.LABELS} GROUP BY ALL
)
SELECT user_id, date, coalesce(t.n, 0) AS n_texts, coalesce(l.n, 0) AS n_labels,
       CASE WHEN l.n IS NULL THEN 'no_label' WHEN t.n IS NULL THEN 'no_text'
            WHEN n_classes = 2 THEN 'conflict' ELSE 'several' END AS status
FROM t FULL JOIN l USING (user_id, date) WHERE n_texts <> 1 OR n_labels <> 1
"""
