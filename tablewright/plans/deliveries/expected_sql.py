"""DuckDB SQL for the expected result of the CSV export round trip."""

CSV_EXPORT_ROUND_TRIP = """
SELECT row_no, nullif(show_id, '') AS show_id, nullif(show_type, '') AS show_type, nullif(title, '') AS title,
       nullif(director, '') AS director, nullif(cast_names, '') AS cast_names, nullif(country, '') AS country,
       nullif(date_added, '') AS date_added, release_year, nullif(rating, '') AS rating,
       nullif(duration, '') AS duration, nullif(listed_in, '') AS listed_in,
       nullif(description, '') AS description
FROM raw_titles"""
