-- Every entry beside every order of its company from the days before, compared by edit distance.
WITH entries AS (
    SELECT DISTINCT *, regexp_replace(upper(regexp_replace(order_number_typed, '[^A-Za-z0-9]', '', 'g')), '^ORD', '') AS code
    FROM loading_sheets
), numbers AS (
    SELECT DISTINCT id, company_id, order_date, regexp_replace(upper(regexp_replace(order_number, '[^A-Za-z0-9]', '', 'g')), '^ORD', '') AS code
    FROM order_headers
    WHERE deleted_at IS NULL
), candidates AS (
    SELECT e.id AS entry_id, n.id AS order_id, levenshtein(e.code, n.code) AS edits
    FROM entries AS e
    JOIN numbers AS n ON e.company_id = n.company_id AND e.load_date - n.order_date::DATE BETWEEN 0 AND 3
    WHERE e.code <> '' AND levenshtein(e.code, n.code) <= 2
), best AS (
    SELECT entry_id, edits::INTEGER AS edits, count(*) AS n, min(order_id) AS order_id
    FROM candidates
    GROUP BY entry_id, edits
    QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY edits) = 1
)
SELECT e.id AS entry_id, e.route_id,
       CASE WHEN n IS NULL THEN 'NONE' WHEN n = 1 THEN 'MATCHED' ELSE 'AMBIGUOUS' END AS outcome,
       edits, CASE WHEN n = 1 THEN order_id END AS order_id
FROM entries AS e
LEFT JOIN best ON entry_id = e.id
