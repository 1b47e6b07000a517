"""DuckDB SQL equivalents of the final results of :mod:`starsift.plans.streams`."""

from starsift.plans import dataset_sql as data

STREAM_REVIEW_UPSERTS = f"SELECT * FROM {data.STORED_FEED_REVIEWS}"

STREAM_FEED_HEALTH = f"""
SELECT date_trunc('hour', f.arrived_at) AS hour, kind, count(*) AS n_lines,
       count(*) FILTER (record_id IS NULL) AS n_rejected,
       count(*) FILTER (f.arrived_at::DATE - date > 7) AS n_late
FROM {data.FEED} f LEFT JOIN {data.REVIEW_RECORDS} USING (line_id)
WHERE kind IN ('review', 'business', 'user') GROUP BY ALL
"""

STREAM_TERM_COUNTS = f"SELECT * FROM {data.TERM_COUNTS}"

STREAM_MONTHLY_RATINGS = f"""
SELECT business_id, date_trunc('month', date)::DATE AS month, {data.STAR_COUNTS},
       avg(stars) AS avg_stars
FROM {data.RATED_REVIEWS} JOIN {data.RESTAURANTS} ON b_id = business_id
WHERE date IS NOT NULL GROUP BY ALL
"""

STREAM_CURRENT_RATINGS = f"""
WITH edits AS {data.latest_per_key(data.REVIEW_RECORDS, "review_id")}
SELECT business_id, count(*) AS n_reviews, avg(stars) AS avg_stars
FROM (SELECT business_id, stars FROM edits
      UNION ALL SELECT business_id, stars FROM {data.REVIEWS} ANTI JOIN edits USING (review_id))
WHERE business_id IS NOT NULL AND stars BETWEEN 1 AND 5 GROUP BY business_id
"""

STREAM_LABEL_JOIN = f"SELECT * FROM {data.LABELLED_PAIRS}"
