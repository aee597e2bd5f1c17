-- Each country's faults, with overlaps found by comparing every two of its versions.
WITH judged AS (
    SELECT *,
           row_number() OVER (PARTITION BY country_name, iso_code
                              ORDER BY end_year DESC, start_year DESC, country_key DESC) = 1
               AS is_latest,
           (SELECT count(*)
            FROM dim_country other
            WHERE other.country_name = this.country_name AND other.iso_code = this.iso_code
              AND other.country_key < this.country_key
              AND greatest(other.start_year, this.start_year)
                  <= least(other.end_year, this.end_year)
           ) AS clashes
    FROM dim_country this
)
SELECT country_name, iso_code, count(*) AS versions,
       count(*) FILTER (start_year > end_year) AS backward_ranges,
       sum(clashes)::BIGINT AS overlapping_pairs, max(country_key) FILTER (is_latest) AS latest_key,
       count(*) FILTER (is_current <> is_latest) AS wrong_flags
FROM judged
GROUP BY ALL
HAVING backward_ranges + overlapping_pairs + wrong_flags > 0
