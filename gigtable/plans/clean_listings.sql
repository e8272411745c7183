-- Clean event rows computed from the raw_listings table, in DuckDB SQL, as an independent
-- statement of the cleaning rules. Patterns use explicit ASCII white space and line-terminator
-- classes so that they mean the same as the Java patterns of the Spark job.
WITH trimmed AS (
    SELECT trim(name, ' ') AS t_name, trim(start_date, ' ') AS t_start, trim(end_date, ' ') AS t_end,
           trim(location, ' ') AS t_location, trim(address, ' ') AS t_address, trim(latitude, ' ') AS t_latitude,
           trim(longitude, ' ') AS t_longitude, trim(capacity, ' ') AS t_capacity, trim(price, ' ') AS t_price,
           trim(genre, ' ') AS t_genre, trim(lineup, ' ') AS t_lineup, trim(state, ' ') AS t_state, year AS t_year
    FROM raw_listings
), kept AS (
    SELECT * FROM trimmed
    WHERE t_name IS NOT NULL AND lower(t_name) NOT IN ('night harbour festival', 'night harbour festivals')
), parts AS (
    SELECT *,
        split_part(t_start, 'T', 1) AS sd_head,
        CASE WHEN strpos(t_start, 'T') > 0 THEN substr(t_start, strpos(t_start, 'T') + 1) END AS sd_tail,
        split_part(t_end, 'T', 1) AS ed_head,
        CASE WHEN strpos(t_end, 'T') > 0 THEN substr(t_end, strpos(t_end, 'T') + 1) END AS ed_tail,
        CASE WHEN t_price = 'Free entrance' THEN '0,00'
             ELSE nullif(regexp_extract(t_price, 'Presale:[\t\n\x0B\f\r ]*([0-9]{1,3},[0-9]{2})', 1), '') END AS pre_txt,
        CASE WHEN t_price = 'Free entrance' THEN '0,00'
             ELSE nullif(regexp_extract(t_price, 'Door:[\t\n\x0B\f\r ]*([0-9]{1,3},[0-9]{2})', 1), '') END AS door_txt
    FROM kept
), typed AS (
    SELECT *,
        trim(regexp_replace(trim(regexp_replace(trim(regexp_replace(trim(regexp_replace(
            replace(upper(t_name), 'ẞ', 'SS'),
            '^(NHF )|( NHF)$', '', 'g'), ' '), '^(NHF: )|( NHF)$', '', 'g'), ' '),
            '(?s)@.*$', '', 'g'), ' '), '^[^\w]+|[^\w]+$', '', 'g'), ' ') AS EventName,
        CASE WHEN regexp_full_match(sd_head, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(sd_head, '%Y-%m-%d') AS DATE) END AS StartDate,
        CASE WHEN regexp_full_match(sd_tail, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN sd_tail END AS StartTime,
        CASE WHEN regexp_full_match(ed_head, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(ed_head, '%Y-%m-%d') AS DATE) END AS EndDate,
        CASE WHEN regexp_full_match(ed_tail, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN ed_tail END AS EndTime,
        array_to_string(list_transform(string_split(trim(regexp_replace(t_location, '(?s)\(.*\)', '', 'g'), ' '), ' '),
            lambda w: replace(upper(substr(w, 1, 1)), 'ẞ', 'SS') || lower(substr(w, 2))), ' ') AS LocationLabel,
        array_to_string(list_transform(string_split(trim(regexp_replace(t_address, '(?s)\(.*\)', '', 'g'), ' '), ' '),
            lambda w: replace(upper(substr(w, 1, 1)), 'ẞ', 'SS') || lower(substr(w, 2))), ' ') AS Address,
        CASE WHEN regexp_full_match(t_latitude, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(t_latitude AS DOUBLE) END AS Latitude,
        CASE WHEN regexp_full_match(t_longitude, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(t_longitude AS DOUBLE) END AS Longitude,
        CASE WHEN regexp_full_match(t_capacity, '[+-]?[0-9]+') THEN TRY_CAST(t_capacity AS INTEGER) END AS Capacity,
        TRY_CAST(replace(coalesce(pre_txt, door_txt), ',', '.') AS DECIMAL(4, 2)) AS PricePresale,
        TRY_CAST(replace(coalesce(door_txt, pre_txt), ',', '.') AS DECIMAL(4, 2)) AS PriceDoor,
        CASE WHEN t_genre IS NOT NULL THEN list_filter(list_transform(string_split(replace(t_genre, '.', ','), ','),
            lambda x: regexp_replace(trim(replace(upper(x), 'ẞ', 'SS'), ' '), '[^a-zA-Z0-9\t\n\x0B\f\r ,]', '', 'g')),
            lambda x: x <> '') END AS Genre,
        CASE WHEN t_lineup IS NOT NULL THEN list_filter(list_transform(string_split(replace(upper(
            regexp_replace(regexp_replace(regexp_replace(t_lineup, '[\x{2019}\x{FFFD}'']', '', 'g'),
                '\([^\n\r\x{85}\x{2028}\x{2029}]*?\)', '', 'g'),
                '(?i)[\t\n\x0B\f\r ](?:vs|en|b2b)[\t\n\x0B\f\r ]*', ', ', 'g')), 'ẞ', 'SS'), ','),
            lambda x: trim(x, ' ')), lambda x: x <> '') END AS Lineup,
        coalesce(contains(upper(t_state), 'SOLD OUT'), false) AS IsSoldOut,
        coalesce(contains(upper(t_state), 'CANCELLED'), false) AS IsCancelled
    FROM parts
), rows AS (
    SELECT *,
        CAST(year(StartDate) AS INTEGER) AS Edition,
        CAST((EndDate - StartDate) * 1440
             + (CAST(substr(EndTime, 1, 2) AS INTEGER) * 60 + CAST(substr(EndTime, 4, 2) AS INTEGER))
             - (CAST(substr(StartTime, 1, 2) AS INTEGER) * 60 + CAST(substr(StartTime, 4, 2) AS INTEGER)) AS DOUBLE)
            AS EventDurationMin
    FROM typed
), lookup AS (
    SELECT Address, LocationLabel AS VenueName FROM (
        SELECT Address, LocationLabel,
               row_number() OVER (PARTITION BY Address
                                  ORDER BY length(LocationLabel) ASC NULLS FIRST, LocationLabel ASC NULLS FIRST) AS rn
        FROM rows WHERE Address IS NOT NULL) AS ranked
    WHERE rn = 1
)
SELECT r.Edition, r.EventName, r.StartDate, r.StartTime, r.EndDate, r.EndTime, r.EventDurationMin,
       l.VenueName, r.Address, r.Latitude, r.Longitude, r.PricePresale, r.PriceDoor, r.Capacity,
       r.Genre, r.Lineup, r.IsSoldOut, r.IsCancelled,
       r.t_name, r.t_start, r.t_end, r.t_location, r.t_address, r.t_latitude, r.t_longitude, r.t_capacity,
       r.t_price, r.t_genre, r.t_lineup, r.t_state, r.t_year, r.LocationLabel
FROM rows AS r LEFT JOIN lookup AS l ON r.Address = l.Address
