"""DuckDB SQL equivalents of the plans in :mod:`starsift.plans.ratings`."""

from starsift.plans import dataset_sql as data

SUCCESSFUL_RATING_PATTERNS = f"""
SELECT business_id, year(date)::INT AS year, count(*) AS n_reviews, {data.STAR_COUNTS},
       avg(stars) AS avg_stars
FROM {data.RATED_REVIEWS} JOIN {data.RESTAURANTS} ON b_id = business_id
WHERE b_stars BETWEEN 4 AND 5 AND review_count >= 20 AND date IS NOT NULL GROUP BY ALL
"""

RATINGS_BY_INCOME_AND_PRICE = f"""
SELECT {data.INCOME_BAND} AS income_band, pricerange, count(DISTINCT b_id) AS n_restaurants,
       count(stars) AS n_reviews, avg(stars) AS avg_stars, avg((stars >= 4)::INT) AS high_share
FROM {data.RESTAURANTS} JOIN {data.INCOME} ON zip_code = postal_code
LEFT JOIN {data.RATED_REVIEWS} ON b_id = business_id
WHERE avg_income IS NOT NULL GROUP BY ALL
"""

INCOME_RATING_CORRELATION = f"""
WITH points AS (
    SELECT b_id, b.state, avg_income / 10000 AS x, sum(r_stars) / count(*) AS y
    FROM {data.STORED_REVIEWS} JOIN {data.INCOME} USING (zip_code)
    JOIN {data.RESTAURANTS} b ON b_id = business_id
    WHERE r_stars BETWEEN 1 AND 5 AND avg_income IS NOT NULL GROUP BY ALL
)
SELECT state, count(*) AS n_restaurants,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(y, x), NULL) AS correlation,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, regr_slope(y, x), NULL) AS slope
FROM points GROUP BY state
"""

AREA_RATING_ROLLUP = f"""
SELECT CASE grouping(state, county, zip_code)
           WHEN 0 THEN 'zip' WHEN 1 THEN 'county' WHEN 3 THEN 'state' ELSE 'all' END AS level,
       state, county, zip_code, count(*) AS n_reviews,
       count(DISTINCT business_id) AS n_restaurants, count(DISTINCT user_id) AS n_reviewers,
       avg(r_stars) FILTER (r_stars BETWEEN 1 AND 5) AS avg_stars
FROM {data.STORED_REVIEWS} JOIN {data.INCOME} USING (zip_code)
GROUP BY ROLLUP (state, county, zip_code) HAVING count(*) > 0
"""

CATEGORY_RATINGS = f"""
WITH tags AS (
    SELECT DISTINCT b_id, state, trim(unnest(string_split(categories, ',')), ' ') AS category
    FROM {data.RESTAURANTS}
)
SELECT state, category, count(DISTINCT b_id) AS n_restaurants, count(stars) AS n_reviews,
       avg(stars) AS avg_stars
FROM tags LEFT JOIN {data.RATED_REVIEWS} ON b_id = business_id WHERE category <> '' GROUP BY ALL
"""

TOP_RESTAURANTS_PER_CITY = f"""
WITH candidates AS (
    SELECT state, lower(trim(city, ' ')) AS city, business_id, name, count(*) AS n_reviews,
           sum(stars) / count(*) AS avg_stars
    FROM {data.RESTAURANTS} JOIN {data.RATED_REVIEWS} ON b_id = business_id
    WHERE trim(city, ' ') <> '' GROUP BY 1, 2, 3, 4 HAVING count(*) >= 20
)
SELECT state, city,
       row_number() OVER (
           PARTITION BY state, city ORDER BY avg_stars DESC, n_reviews DESC, business_id
       )::INT AS rank,
       business_id, name, n_reviews, avg_stars
FROM candidates QUALIFY rank <= 10
"""

MONTHLY_RATING_TREND = f"""
SELECT DISTINCT business_id, month, count(*) OVER same AS n_reviews,
       avg(stars) OVER same AS avg_stars,
       avg(stars) OVER (to_date RANGE INTERVAL 11 MONTHS PRECEDING) AS trailing_avg_stars,
       avg(stars) OVER to_date AS running_avg_stars
FROM (SELECT business_id, stars, date_trunc('month', date)::DATE AS month FROM {data.RATED_REVIEWS})
WHERE business_id IS NOT NULL AND month IS NOT NULL
WINDOW same AS (PARTITION BY business_id, month),
       to_date AS (PARTITION BY business_id ORDER BY month)
"""

REVIEWER_COHORTS = f"""
WITH members AS (
    SELECT user_id, member_since, year(member_since)::INT AS cohort_year,
           count(*) OVER (PARTITION BY year(member_since)) AS cohort_size
    FROM reviewers
)
SELECT cohort_year, (year(date) - cohort_year)::INT AS years_since, cohort_size,
       count(DISTINCT user_id) AS n_active, count(*) AS n_reviews, avg(stars) AS avg_stars
FROM members JOIN {data.RATED_REVIEWS} USING (user_id) WHERE date >= member_since GROUP BY ALL
"""

NEARBY_COMPETITORS = f"""
WITH places AS (
    SELECT b_id, pricerange, latitude, longitude,
           (SELECT avg(stars) FROM {data.RATED_REVIEWS} WHERE business_id = b_id) AS avg_stars
    FROM {data.RESTAURANTS} WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), pairs AS (
    SELECT a, b, 2 * 6371 * asin(least(1, sqrt(
        sin(radians(b.latitude - a.latitude) / 2) ^ 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
          * sin(radians(b.longitude - a.longitude) / 2) ^ 2))) AS distance_km
    FROM places a JOIN places b ON a.b_id <> b.b_id
)
SELECT a.b_id AS business_id,
       row_number() OVER (PARTITION BY a.b_id ORDER BY round(distance_km, 6), b.b_id)::INT AS rank,
       b.b_id AS competitor_id, distance_km, a.pricerange, b.pricerange AS competitor_pricerange,
       a.avg_stars, b.avg_stars AS competitor_avg_stars
FROM pairs WHERE distance_km <= 10 QUALIFY rank <= 5
"""
