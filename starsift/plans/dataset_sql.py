"""DuckDB subqueries for a dataset's derived tables, shared by the other ``*_sql`` modules."""

STATES = """(
    VALUES ('arizona', 'az'), ('illinois', 'il'), ('nevada', 'nv'), ('north carolina', 'nc'),
           ('ohio', 'oh'), ('pennsylvania', 'pa'), ('wisconsin', 'wi')
) AS states(state_name, code)"""

IN_COVERED_STATE = "state IN ('AZ', 'IL', 'NC', 'NV', 'OH', 'PA', 'WI')"

IS_RESTAURANT = (
    f"is_open = 1 AND {IN_COVERED_STATE} AND contains(categories, 'Restaurant')"
)

DISQUALIFICATION_REASON = f"""CASE
    WHEN (is_open = 1) IS NOT TRUE THEN 'not_open'
    WHEN ({IN_COVERED_STATE}) IS NOT TRUE THEN 'other_state'
    WHEN contains(categories, 'Restaurant') IS NOT TRUE THEN 'not_restaurant'
END"""

REVIEWS = "(SELECT DISTINCT * FROM reviews)"

RATED_REVIEWS = "(SELECT DISTINCT * FROM reviews WHERE stars BETWEEN 1 AND 5)"

STAR_COUNTS = ", ".join(f"count(*) FILTER (stars = {n}) AS n_{n}" for n in range(1, 6))

RESTAURANT_COLUMNS = """
    business_id AS b_id, name, city, state, review_count, categories, postal_code, latitude,
    longitude,
    CASE WHEN regexp_full_match(price_raw, ' *[+-]?[0-9]{1,9} *') THEN price_raw::INT ELSE 0 END
        AS pricerange,
    stars AS b_stars"""

RESTAURANTS = f"""(
    SELECT {RESTAURANT_COLUMNS}
    FROM (SELECT *, attributes.restaurantspricerange2 AS price_raw FROM businesses)
    WHERE {IS_RESTAURANT}
)"""


def areas_for_states(states: str) -> str:
    """Build a subquery for the parsed income rows of the given states."""
    return rf"""(
    SELECT lower(c2) AS area, code,
           lower(split_part(split_part(c2, ',', 1), ' ', 1)) AS short_name,
           regexp_replace(lower(trim(split_part(c2, ',', 1), ' ')), ' county$', '') AS full_name,
           CASE WHEN regexp_full_match(c7, ' *[+-]?[0-9]{{1,9}}(\.[0-9]+)? *')
                THEN split_part(c7, '.', 1)::INT END AS avg_income
    FROM county_income JOIN {states} ON state_name = lower(trim(split_part(c2, ',', 2), ' '))
)"""


AREAS = areas_for_states(STATES)


def income_by(county_column: str, areas: str = AREAS) -> str:
    """Build the income subquery, with ``short_name`` or ``full_name`` as the county join key."""
    return f"""(
    SELECT zip_code, code AS state, {county_column} AS county, avg_income
    FROM zip_codes z JOIN {areas} ON code = lower(z.state) AND {county_column} = lower(z.county)
    WHERE zip_code IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY zip_code ORDER BY avg_income DESC NULLS LAST, code, {county_column}) = 1
)"""


INCOME = income_by("short_name")

INCOME_BAND = "(floor(avg_income / 10000) * 10000)::INT"


def kept(reviews: str, income: str = INCOME) -> str:
    """Build a subquery for the ``reviews`` eligible for loading, in the review table's schema."""
    return f"""(
    SELECT review_id, business_id, zip_code, user_id, text AS review, stars AS r_stars,
           date AS r_date
    FROM {reviews} JOIN {RESTAURANTS} ON b_id = business_id JOIN {income} ON zip_code = postal_code
)"""


STORED_REVIEWS = kept(REVIEWS)


def _json_string(path: str) -> str:
    return f"CASE WHEN json_type(body, '$.{path}') = 'VARCHAR' THEN body ->> '$.{path}' END"


def _json_number(path: str) -> str:
    return f"""CASE WHEN json_type(body, '$.{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (body ->> '$.{path}')::DOUBLE END"""


def _json_integer(path: str, data_type: str) -> str:
    return f"""CASE WHEN {_json_number(path)} % 1 = 0
        THEN try_cast(body ->> '$.{path}' AS {data_type}) END"""


def _json_date(path: str) -> str:
    return (
        rf"try_cast(regexp_extract({_json_string(path)}, '^\d{{4}}-\d\d-\d\d') AS DATE)"
    )


FEED = f"""(
    SELECT *, nullif(CASE kind WHEN 'review' THEN {_json_string("review_id")}
                               WHEN 'business' THEN {_json_string("business_id")}
                               WHEN 'user' THEN {_json_string("user_id")} END, '') AS record_id
    FROM (SELECT *, CASE WHEN json_valid(line) THEN line END AS body FROM feed_lines)
)"""

REVIEW_RECORDS = f"""(
    SELECT arrived_at, line_id, record_id AS review_id, {_json_string("business_id")} AS business_id,
           {_json_string("user_id")} AS user_id, {_json_string("text")} AS text,
           {_json_integer("stars", "INT")} AS stars, {_json_date("date")} AS date
    FROM {FEED} WHERE kind = 'review' AND record_id IS NOT NULL
)"""

BUSINESS_RECORDS = f"""(
    SELECT arrived_at, line_id, record_id AS business_id, {_json_string("name")} AS name,
           {_json_string("city")} AS city, {_json_string("state")} AS state,
           {_json_string("postal_code")} AS postal_code, {_json_number("latitude")} AS latitude,
           {_json_number("longitude")} AS longitude, {_json_number("stars")} AS stars,
           {_json_integer("review_count", "BIGINT")} AS review_count,
           {_json_integer("is_open", "INT")} AS is_open, {_json_string("categories")} AS categories,
           {_json_string("attributes.RestaurantsPriceRange2")} AS price_raw
    FROM {FEED} WHERE kind = 'business' AND record_id IS NOT NULL
)"""

USER_RECORDS = f"""(
    SELECT arrived_at, line_id, record_id AS user_id, {_json_number("average_stars")} AS average_stars,
           {_json_integer("review_count", "BIGINT")} AS review_count,
           {_json_date("member_since")} AS member_since
    FROM {FEED} WHERE kind = 'user' AND record_id IS NOT NULL
)"""


def latest_per_key(records: str, key: str) -> str:
    """Build a subquery for the latest record per key, by arrival order."""
    return f"""(
    SELECT * FROM {records}
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY arrived_at DESC, line_id DESC) = 1
)"""


_ELIGIBLE_REVIEW_RECORDS = f"""(
    SELECT * FROM {REVIEW_RECORDS}
    WHERE business_id IN (SELECT b_id FROM {RESTAURANTS} JOIN {INCOME} ON zip_code = postal_code)
)"""

STORED_FEED_REVIEWS = kept(latest_per_key(_ELIGIBLE_REVIEW_RECORDS, "review_id"))

_FIELDS = r"regexp_extract_all(line, '[^ \t\n\x0B\f\r]+')"
_ID = "[0-9]{1,18}"
_DATE = "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
_RATING = r"[0-9](\.[0-9]+)?"


def _field(position: int, pattern: str, data_type: str) -> str:
    return f"""CASE WHEN regexp_full_match(f[{position}], '{pattern}')
        THEN try_cast(f[{position}] AS {data_type}) END"""


LABEL_LINES = f"""(
    SELECT line_id, {_field(1, _ID, "BIGINT")} AS user_id, {_field(2, _ID, "BIGINT")} AS prod_id,
           {_field(3, _RATING, "DOUBLE")} AS rating, {_field(4, "-?1", "INT")} AS label,
           {_field(5, _DATE, "DATE")} AS date,
           user_id IS NOT NULL AND prod_id IS NOT NULL AND rating IS NOT NULL
               AND label IS NOT NULL AND date IS NOT NULL AS well_formed
    FROM (SELECT line_id, {_FIELDS} AS f FROM label_lines)
)"""

CONTENT_LINES = f"""(
    SELECT line_id, {_field(1, _ID, "BIGINT")} AS user_id, f[2] AS name,
           {_field(3, _DATE, "DATE")} AS date, coalesce(array_to_string(f[4:], ' '), '') AS review,
           user_id IS NOT NULL AND date IS NOT NULL AS well_formed
    FROM (SELECT line_id, {_FIELDS} AS f FROM content_lines)
)"""

LABELS = f"(SELECT * FROM {LABEL_LINES} WHERE well_formed)"

TEXTS = f"(SELECT * FROM {CONTENT_LINES} WHERE well_formed)"

LABELLED_REVIEWS = (
    f"(SELECT DISTINCT user_id, prod_id, rating, label, date FROM {LABELS})"
)

LABELLED_PAIRS = f"""(
    SELECT t.line_id AS content_line_id, l.line_id AS label_line_id, user_id, prod_id, date, review,
           (l.label = 1)::DOUBLE AS label
    FROM {TEXTS} t JOIN {LABELS} l USING (user_id, date)
    WHERE regexp_full_match(name, '{_ID}') AND try_cast(name AS BIGINT) = prod_id
)"""

EXAMPLES = f"""(
    SELECT user_id, date, prod_id, rating, review, (l.label = 1)::DOUBLE AS label
    FROM {TEXTS} t JOIN {LABELS} l USING (user_id, date)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY date, t.line_id, l.line_id) = 1
)"""


def cleaned(text: str) -> str:
    """Build an expression that keeps only ASCII letters, digits, spaces and commas in ``text``."""
    return f"regexp_replace({text}, '[^[:alnum:] ,]', '', 'g')"


def tokens(text: str) -> str:
    """Build an expression that splits ``text`` into a list of the classifier's tokens."""
    return f"coalesce(regexp_extract_all(lower({cleaned(text)}), '[^ ]+'), [])"


def _split_words(clean_text: str) -> str:
    return f"coalesce(regexp_extract_all({clean_text}, '[[:alnum:]]+'), [])"


SPACED_TEXT = r"regexp_replace(text, '[\t\n\x0B\f\r]', ' ', 'g')"

CASED_WORDS = _split_words(cleaned("text"))

WORDS = _split_words(f"lower({cleaned('text')})")

SPACED_WORDS = _split_words(f"lower({cleaned(SPACED_TEXT)})")

LEMMA_FORMS = """(
    SELECT lemma, trim(form, ' ') AS form
    FROM (SELECT split_part(line, ' ', 1) AS lemma,
                 unnest(string_split(substr(line, strpos(line, ' ') + 1), chr(9))) AS form
          FROM lemma_lines WHERE strpos(line, ' ') > 1)
)"""

DICTIONARY = f"""(
    SELECT form, min(lemma) AS lemma, count(DISTINCT lemma) AS n_lemmas
    FROM {LEMMA_FORMS} WHERE form <> '' GROUP BY form
)"""

STOP_WORDS = "(SELECT lower(word) FROM stop_words)"


def terms(reviews: str, words: str = WORDS) -> str:
    """Build a subquery with one row per term occurrence in ``reviews``."""
    return f"""(
    SELECT review_id, business_id, stars, coalesce(lemma, word) AS term
    FROM (SELECT review_id, business_id, stars, unnest({words}) AS word FROM {reviews})
    LEFT JOIN {DICTIONARY} ON form = word
    WHERE business_id IS NOT NULL AND lower(coalesce(lemma, word)) NOT IN {STOP_WORDS}
)"""


TERM_COUNTS = (
    f"(SELECT business_id, term, count(*) AS n FROM {terms(REVIEWS)} GROUP BY ALL)"
)
