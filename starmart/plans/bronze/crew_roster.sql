WITH polls AS (
    SELECT poll_id, try_cast(payload AS JSON) AS body,
           NOT coalesce(
               http_status < 400 AND json_type(body, '$.number') IN ('BIGINT', 'UBIGINT')
               AND json_type(body, '$.people') = 'ARRAY'
               AND list_has_all(['OBJECT'], json_type(body, '$.people[*]')), false) AS used_default
    FROM raw_crew_polls
), rosters AS (
    SELECT poll_id, used_default, (body ->> 'number')::BIGINT AS people_count,
           from_json(json_extract(body, 'people'), '[{"name": "TEXT", "craft": "TEXT"}]') AS people
    FROM polls WHERE NOT used_default
    UNION ALL
    SELECT poll_id, used_default, 12,
           [{'name': 'Crew ' || n, 'craft': 'Unknown'} FOR n IN range(1, 13)]
    FROM polls WHERE used_default
)
SELECT poll_id, n::INTEGER AS person_no, people_count, person.name, person.craft, used_default,
       person.name || ' is currently in space flying on the ' || person.craft || '! Hello! :)'
           AS line
FROM rosters, unnest(people) WITH ORDINALITY AS listed (person, n)
