"""DuckDB reference queries for the parts of :mod:`starsift.plans.classifier` expressible in SQL.

SQL cannot fit the model, so these queries read precomputed scores from a ``text_scores`` table
with ``scored_text``, ``p_genuine`` and ``prediction`` for every distinct text, including null.
"""

from starsift.plans import dataset_sql as data


def _join_scores(relation: str, text: str) -> str:
    return f"(SELECT * FROM {relation} JOIN text_scores ON scored_text IS NOT DISTINCT FROM {text})"


_STORED = _join_scores(data.STORED_REVIEWS, "review")
_REVIEWS = _join_scores(data.REVIEWS, "text")
_EDITS = _join_scores(data.latest_per_key(data.REVIEW_RECORDS, "review_id"), "text")

SCORE_REVIEWS_EXPORT_FROM_SCORES = f"""
SELECT review_id, business_id, zip_code, user_id, {data.cleaned("review")} AS review, r_stars,
       r_date, prediction
FROM {_STORED}
"""

ATTACH_PREDICTIONS_FROM_SCORES = (
    f"SELECT * EXCLUDE (scored_text, p_genuine) FROM {_STORED}"
)

RESCORE_CHANGED_REVIEWS_FROM_SCORES = f"""
SELECT coalesce(r.review_id, e.review_id) AS review_id,
       CASE WHEN r.review_id IS NULL THEN 'new'
            WHEN e.review_id IS NOT NULL AND e.text IS DISTINCT FROM r.text THEN 'changed'
            ELSE 'kept' END AS status,
       r.prediction AS old_prediction, coalesce(e.prediction, r.prediction) AS prediction
FROM {_REVIEWS} r FULL JOIN {_EDITS} e ON r.review_id = e.review_id
"""

DECEPTIVE_HIGH_VS_GENUINE_LOW_FROM_SCORES = f"""
SELECT business_id, count(*) AS n_reviews, count(*) FILTER (r_stars IN (4, 5)) AS n_high,
       count(*) FILTER (r_stars IN (1, 2)) AS n_low,
       count(*) FILTER (r_stars IN (4, 5) AND prediction = 0) AS n_deceptive_high,
       count(*) FILTER (r_stars IN (1, 2) AND prediction = 1) AS n_genuine_low
FROM {_STORED} GROUP BY ALL
"""

GENUINE_RATING_PATTERNS_FROM_SCORES = f"""
SELECT business_id, year(r_date)::INT AS year, count(*) AS n_reviews, avg(r_stars) AS avg_stars,
       count(*) FILTER (prediction = 1) AS n_genuine,
       avg(r_stars) FILTER (prediction = 1) AS avg_genuine_stars
FROM {_STORED} WHERE r_date IS NOT NULL AND r_stars BETWEEN 1 AND 5 GROUP BY ALL
"""

DECEPTIVE_SHARE_BY_INCOME_FROM_SCORES = f"""
SELECT state, {data.INCOME_BAND} AS income_band, count(DISTINCT business_id) AS n_restaurants,
       count(*) AS n_reviews, count(*) FILTER (prediction = 0) AS n_deceptive,
       avg(1 - prediction) AS deceptive_share
FROM {_STORED} JOIN {data.INCOME} USING (zip_code) WHERE avg_income IS NOT NULL GROUP BY ALL
"""

MODERATION_QUEUE_FROM_SCORES = f"""
SELECT business_id,
       row_number() OVER (PARTITION BY business_id ORDER BY p_genuine, review_id)::INT AS rank,
       count(*) OVER (PARTITION BY business_id) AS n_reviews, review_id, stars, p_genuine
FROM {_REVIEWS} WHERE business_id IS NOT NULL QUALIFY rank <= 5
"""

GENUINE_TERM_COUNTS_FROM_SCORES = f"""
SELECT t.business_id, term, count(*) AS n, count(*) FILTER (prediction = 1) AS n_genuine
FROM {data.terms(data.REVIEWS)} t JOIN {_REVIEWS} USING (review_id)
GROUP BY ALL HAVING count(*) >= 5
"""

REVIEWER_RISK_PROFILES_FROM_SCORES = f"""
SELECT user_id, count(*) AS n_reviews, max(n_that_day) AS max_per_day,
       (min(date) - min(member_since))::INT AS first_review_days,
       avg((stars IN (1, 5))::INT) FILTER (stars BETWEEN 1 AND 5) AS extreme_share,
       avg(abs(stars - others)) FILTER (stars BETWEEN 1 AND 5) AS avg_deviation,
       count(*) FILTER (prediction = 0) AS n_deceptive
FROM (
    SELECT *, count(date) OVER (PARTITION BY user_id, date) AS n_that_day,
           (SELECT avg(stars) FROM {data.RATED_REVIEWS} other
            WHERE other.business_id = own.business_id AND other.user_id <> own.user_id) AS others
    FROM {_REVIEWS} own WHERE user_id IS NOT NULL
) LEFT JOIN reviewers USING (user_id) GROUP BY ALL
"""
