"""DuckDB reference SQL that computes the expected results of the colour queries."""

CHOICES = """
SELECT seq, ts, fields[1] AS user_name, fields[2] AS colour,
       lag(fields[2]) OVER (PARTITION BY fields[1] ORDER BY seq) AS previous_colour
FROM (SELECT seq, ts, string_split(lower(rec_value), ',') AS fields FROM colour_lines)
WHERE fields[2] IN ('red', 'green', 'blue')
"""

LINE_STATUSES = """
WITH classified AS (
    SELECT seq, string_split(lower(rec_value), ',') AS fields,
           CASE WHEN rec_value IS NULL THEN 'null_line'
                WHEN len(fields) < 2 THEN 'no_comma'
                WHEN array_to_string(fields[2:], '') = '' THEN 'missing_field'
                WHEN fields[2] NOT IN ('red', 'green', 'blue') THEN 'other_colour'
                ELSE 'accepted' END AS status
    FROM colour_lines
)
SELECT seq, status,
       CASE WHEN status IN ('accepted', 'other_colour') THEN fields[1] END AS user_name,
       CASE WHEN status IN ('accepted', 'other_colour') THEN fields[2] END AS colour
FROM classified
"""

USER_COLOURS = f"""
SELECT user_name, arg_max(colour, seq) AS colour, max(seq) AS seq
FROM ({CHOICES}) GROUP BY user_name
"""

USERS_PER_COLOUR = f"""
SELECT colour, count(user_name) AS user_count
FROM (SELECT DISTINCT colour FROM ({CHOICES})) LEFT JOIN ({USER_COLOURS}) USING (colour)
GROUP BY colour
"""

CHOICE_DELTAS = f"""
WITH choices AS ({CHOICES})
SELECT seq, 1 AS delta, user_name, colour FROM choices
UNION ALL
SELECT seq, -1, user_name, previous_colour FROM choices WHERE previous_colour IS NOT NULL
"""

RUNNING_COLOUR_COUNTS = f"""
SELECT seq, delta, colour,
       sum(delta) OVER (PARTITION BY colour ORDER BY seq, delta)::BIGINT AS user_count
FROM ({CHOICE_DELTAS})
"""

COLOUR_MOVES = f"""
WITH moves AS (
    SELECT coalesce(previous_colour, 'none') AS from_colour, colour AS to_colour,
           count(*) AS move_count, count(DISTINCT user_name) AS user_count
    FROM ({CHOICES}) GROUP BY ALL
)
SELECT *, move_count / sum(move_count) OVER (PARTITION BY from_colour) AS move_share FROM moves
"""

STANDINGS_BY_DAY = f"""
WITH choices AS (SELECT *, timezone('UTC', ts)::DATE AS chosen_on FROM ({CHOICES})),
days AS (
    SELECT unnest(generate_series(min(chosen_on), max(chosen_on), INTERVAL 1 DAY))::DATE AS utc_day
    FROM choices
),
held AS (
    SELECT utc_day, user_name, arg_max(colour, seq) AS colour
    FROM days JOIN choices ON chosen_on <= utc_day GROUP BY ALL
)
SELECT utc_day, colour, count(user_name) AS user_count
FROM (SELECT utc_day, unnest(['red', 'green', 'blue']) AS colour FROM days)
LEFT JOIN held USING (utc_day, colour)
GROUP BY ALL
"""

FORECAST_SHARES = f"""
WITH RECURSIVE moves AS ({COLOUR_MOVES}),
colours AS (SELECT unnest(['red', 'green', 'blue']) AS colour),
rates AS (
    SELECT a.colour AS source, b.colour AS target,
           CASE WHEN a.colour IN (SELECT from_colour FROM moves) THEN coalesce(move_share, 0)
                ELSE (a.colour = b.colour)::DOUBLE END AS rate
    FROM colours a JOIN colours b ON true
    LEFT JOIN moves ON from_colour = a.colour AND to_colour = b.colour
),
users AS ({USER_COLOURS}),
forecast AS (
    SELECT 0 AS round_no, colour, count(user_name) / (SELECT count(*) FROM users) AS user_share
    FROM colours LEFT JOIN users USING (colour)
    WHERE EXISTS (FROM users) GROUP BY colour
    UNION ALL
    SELECT round_no + 1, target, sum(user_share * rate)
    FROM forecast JOIN rates ON source = colour WHERE round_no < 10 GROUP BY round_no, target
)
SELECT * FROM forecast
"""
