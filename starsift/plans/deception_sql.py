"""DuckDB reference queries for :mod:`starsift.plans.deception`."""

from starsift.plans import dataset_sql as data

LABELLED_RATING_PATTERNS = f"""
SELECT prod_id, year(date)::INT AS year, count(*) AS n_reviews,
       count(*) FILTER (label = 1) AS n_genuine,
       count(*) FILTER (label = -1 AND rating >= 4) AS n_deceptive_high,
       count(*) FILTER (label = 1 AND rating <= 2) AS n_genuine_low,
       avg(rating) AS avg_rating, avg(rating) FILTER (label = 1) AS avg_genuine_rating
FROM {data.LABELLED_REVIEWS} GROUP BY ALL
"""

RANK_SHIFT_WITHOUT_DECEPTIVE = f"""
WITH products AS (
    SELECT prod_id, avg(rating) AS avg_rating, avg(rating) FILTER (label = 1) AS avg_genuine_rating
    FROM {data.LABELLED_REVIEWS} GROUP BY prod_id HAVING max(label) = 1
)
SELECT *, rank() OVER (ORDER BY round(avg_rating, 9) DESC) AS rank_all,
       rank() OVER (ORDER BY round(avg_genuine_rating, 9) DESC) AS rank_genuine,
       rank_genuine - rank_all AS shift
FROM products
"""

DECEPTION_BY_AUTHOR_ACTIVITY = f"""
SELECT CASE WHEN written >= 20 THEN '20+' WHEN written >= 5 THEN '5-19'
            WHEN written >= 2 THEN '2-4' ELSE '1' END AS activity,
       floor(rating)::INT AS stars, count(DISTINCT user_id) AS n_users, count(*) AS n_reviews,
       count(*) FILTER (label = -1) AS n_deceptive, avg((label = -1)::INT) AS deceptive_share
FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS written FROM {data.LABELLED_REVIEWS})
GROUP BY ALL
"""

_RISK_STEPS = ", ".join(f"""
products_{step} AS MATERIALIZED (
    SELECT prod_id, count(*) AS degree, avg(risk) AS risk
    FROM edges JOIN users_{step - 1} USING (user_id) GROUP BY prod_id
), users_{step} AS MATERIALIZED (
    SELECT user_id, count(*) AS degree, any_value(own.risk) / 2 + avg(p.risk) / 2 AS risk
    FROM edges JOIN products_{step} p USING (prod_id) JOIN users_0 own USING (user_id)
    GROUP BY user_id
)""" for step in range(1, 11))

SPREAD_DECEPTION_RISK = f"""
WITH labelled AS MATERIALIZED {data.LABELLED_REVIEWS},
edges AS MATERIALIZED (SELECT DISTINCT user_id, prod_id FROM labelled),
users_0 AS MATERIALIZED (SELECT user_id, avg((label = -1)::INT) AS risk FROM labelled GROUP BY ALL),
{_RISK_STEPS}
SELECT 'user' AS kind, user_id AS node_id, degree, risk FROM users_10
UNION ALL SELECT 'product', * FROM products_10
"""

REVIEW_BURSTS = f"""
WITH once AS MATERIALIZED (SELECT business_id, date, stars FROM {data.REVIEWS}),
days AS (
    SELECT business_id, date, count(*) AS n_reviews, count(*) FILTER (stars IN (4, 5)) AS n_high,
           count(*) FILTER (stars IN (1, 2)) AS n_low
    FROM once WHERE business_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL HAVING count(*) >= 4
)
SELECT d.business_id, d.date, n_reviews, count(r.date) AS n_before, n_high, n_low
FROM days d
LEFT JOIN once r ON r.business_id = d.business_id AND r.date BETWEEN d.date - 30 AND d.date - 1
GROUP BY ALL HAVING 6 * n_reviews >= count(r.date)
"""

REVIEWER_RINGS = """
WITH RECURSIVE links AS (
    SELECT a.user_id, b.user_id AS other
    FROM reviews a JOIN reviews b USING (business_id, date, stars)
    WHERE a.user_id <> b.user_id GROUP BY ALL HAVING count(DISTINCT business_id) >= 2
), reached(user_id, other) AS (
    SELECT user_id, user_id FROM links
    UNION SELECT r.user_id, l.other FROM reached r JOIN links l ON l.user_id = r.other
)
SELECT user_id, min(other) AS ring_id, count(*) AS ring_size,
       (SELECT count(*) FROM links l WHERE l.user_id = r.user_id) AS n_links
FROM reached r GROUP BY user_id
"""

_BIAS_STEPS = ", ".join(f"""
effects_{step} AS MATERIALIZED (
    SELECT business_id, sum(stars - overall - bias) / (count(*) + 5) AS effect
    FROM ratings JOIN biases_{step - 1} USING (user_id) GROUP BY business_id
), biases_{step} AS MATERIALIZED (
    SELECT user_id, sum(stars - overall - effect) / (count(*) + 5) AS bias
    FROM ratings JOIN effects_{step} USING (business_id) GROUP BY user_id
)""" for step in range(1, 11))

BIAS_ADJUSTED_RATINGS = f"""
WITH ratings AS MATERIALIZED (
    SELECT business_id, user_id, stars, avg(stars) OVER () AS overall
    FROM {data.RATED_REVIEWS} WHERE business_id IS NOT NULL AND user_id IS NOT NULL
), biases_0 AS (SELECT DISTINCT user_id, 0::DOUBLE AS bias FROM ratings),
{_BIAS_STEPS}
SELECT business_id, count(*) AS n_reviews, avg(stars) AS avg_stars,
       any_value(overall + effect) AS adjusted_stars
FROM ratings JOIN effects_10 USING (business_id) GROUP BY business_id
"""
