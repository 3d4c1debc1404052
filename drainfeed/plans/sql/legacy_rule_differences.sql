-- uses: feed_source_rows, legacy_segment_references, legacy_attribute_codes
WITH older AS (
    FROM legacy_segment_references JOIN legacy_attribute_codes USING (facilityoi)
), named AS (
    SELECT facility_type, to_json(s) AS s, to_json(o) AS o, unnest(json_keys(to_json(o))) AS column_name
    FROM feed_source_rows s JOIN older o USING (facilityoi)
), cells AS (
    SELECT facility_type, column_name, s ->> column_name AS today, o ->> column_name AS earlier FROM named WHERE column_name <> 'facilityoi'
)
SELECT facility_type, column_name, count(*) FILTER (today IS NOT DISTINCT FROM earlier) AS same_rows,
       count(today) FILTER (earlier IS NULL) AS current_only_rows, count(earlier) FILTER (today IS NULL) AS legacy_only_rows,
       count(*) FILTER (today <> earlier) AS different_rows
FROM cells GROUP BY ALL
