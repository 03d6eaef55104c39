-- Every record as a canonical offer. Times are UTC, without a zone.
SELECT *,
       strftime(date, '%Y%m%d%H%M%S') || rtrim(strftime(date, '%f'), '0')
           || lower(regexp_replace(name, '[^0-9A-Za-z]', '', 'g')) AS _id,
       regexp_replace(content, '<[^>]*>', '', 'g') AS description,
       CASE WHEN keyword_country IS NOT NULL THEN keyword_country
            WHEN regexp_matches(place, state_codes) THEN 'USA'
            ELSE string_split(place, ', ')[-1] END AS location
FROM (
    SELECT *,
           make_timestamp(epoch_us(try_cast(
               iso.day || ' ' || coalesce(nullif(iso.clock, ''), '00:00') || coalesce(nullif(iso.seconds, ''), ':00')
                   || coalesce(nullif(iso.zone, ''), 'Z') AS TIMESTAMPTZ))) AS date,
           CASE WHEN regexp_matches(lower(place), 'united states|us|u\.s\.') THEN 'USA'
                WHEN regexp_matches(lower(place), 'united kingdom|uk') THEN 'UK'
                WHEN contains(lower(place), 'remote') THEN 'Remote' END AS keyword_country,
           -- Postal codes of the fifty US states, by state name, and of the District of Columbia.
           'AL|AK|AZ|AR|CA|CO|CT|DE|FL|GA|HI|ID|IL|IN|IA|KS|KY|LA|ME|MD|MA|MI|MN|MS|MO|'
               || 'MT|NE|NV|NH|NJ|NM|NY|NC|ND|OH|OK|OR|PA|RI|SC|SD|TN|TX|UT|VT|VA|WA|WV|WI|WY|DC' AS state_codes
    FROM (
        SELECT *, regexp_extract(
            trim(published, ' '),
            '^(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):\d\d)(:\d\d(?:\.\d+)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?$',
            ['day', 'clock', 'seconds', 'zone']) AS iso
        FROM feed_records
    )
)
