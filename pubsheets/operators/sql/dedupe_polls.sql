-- One row per poll_id with its number of delivered copies.
SELECT poll_id, any_value(source) AS source, any_value(observed_at) AS observed_at,
       any_value(href) AS href, any_value(error) AS error, count(*) AS copies
FROM link_polls GROUP BY poll_id
