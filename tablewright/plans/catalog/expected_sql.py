"""DuckDB reference SQL for the expected results of the catalog queries. Each constant is named after its query."""

from tablewright.plans.duckdb_terms import CATALOG_CTES, UPDATE_CTES, date, trim

_BRIDGE_NAME_EXPR = """
    CASE list_name WHEN 'director' THEN 'titulo_directores' WHEN 'cast_names' THEN 'titulo_actores'
                   WHEN 'country' THEN 'titulo_paises' ELSE 'titulo_generos' END"""

CATALOG_TYPES = f"""
WITH {CATALOG_CTES}
SELECT id AS id_tipo, code AS nombre_tipo, IF(code = 'Movie', 'Película', 'Serie de TV') AS descripcion
FROM types"""

RATING_LABELS = """
rating_labels(code, label) AS (
    VALUES ('G', 'General Audiences'), ('PG', 'Parental Guidance'), ('PG-13', 'Parents Cautioned'),
           ('R', 'Restricted'), ('NC-17', 'Adults Only'), ('TV-Y', 'All Children'),
           ('TV-Y7', 'Older Children'), ('TV-G', 'General Audience'), ('TV-PG', 'Parental Guidance'),
           ('TV-14', 'Parents Strongly Cautioned'), ('TV-MA', 'Mature Audience'), ('NR', 'Not Rated'),
           ('UR', 'Unrated'))"""

CATALOG_RATINGS = f"""
WITH {CATALOG_CTES}, {RATING_LABELS}
SELECT id AS id_clasificacion, code AS codigo, coalesce(label, 'Sin descripción') AS descripcion
FROM ratings LEFT JOIN rating_labels USING (code)"""

CATALOG_CODE_DIMENSIONS = f"""
SELECT 'cat_tipos_contenido' AS table_name, * FROM ({CATALOG_TYPES}) AS codes(id, code, descripcion)
UNION ALL SELECT 'cat_clasificaciones', * FROM ({CATALOG_RATINGS})"""

CATALOG_GENRES = f"""
WITH {CATALOG_CTES} SELECT member_id AS id_genero, token AS nombre FROM members WHERE entity = 'genre'"""

CATALOG_COUNTRIES = f"""
WITH {CATALOG_CTES} SELECT member_id AS id_pais, token AS nombre FROM members WHERE entity = 'country'"""

CATALOG_LIST_DIMENSIONS = f"""
SELECT 'cat_generos' AS table_name, id_genero AS id, nombre FROM ({CATALOG_GENRES})
UNION ALL SELECT 'cat_paises', * FROM ({CATALOG_COUNTRIES})"""

CATALOG_PEOPLE = f"""
WITH {CATALOG_CTES}
SELECT member_id AS id_persona, token AS nombre_completo FROM members WHERE entity = 'person'"""

CATALOG_TITLES = f"WITH {CATALOG_CTES} SELECT * EXCLUDE (row_no) FROM titles"

CATALOG_TITLE_DIRECTORS = f"""
WITH {CATALOG_CTES} SELECT id_titulo, member_id AS id_persona FROM pairs WHERE list_name = 'director'"""

CATALOG_TITLE_CAST = f"""
WITH {CATALOG_CTES}
SELECT id_titulo, member_id AS id_persona, token_no AS orden_credito FROM pairs WHERE list_name = 'cast_names'
"""

CATALOG_TITLE_COUNTRIES = f"""
WITH {CATALOG_CTES}
SELECT id_titulo, member_id AS id_pais, token_no = 1 AS es_primario FROM pairs WHERE list_name = 'country'"""

CATALOG_TITLE_GENRES = f"""
WITH {CATALOG_CTES} SELECT id_titulo, member_id AS id_genero FROM pairs WHERE list_name = 'listed_in'"""

# Row counts of the ten normalized tables, computed from the records in the ``kept`` CTE.
_TABLE_SIZE_CTES = """
kept_entries AS (SELECT * FROM entries WHERE row_no IN (SELECT row_no FROM kept)),
kept_pairs AS (SELECT DISTINCT list_name, show_id, token FROM kept_entries),
sizes(table_name, load_order, row_count) AS (
    SELECT 'cat_tipos_contenido', 1, count(DISTINCT show_type) FROM kept
    UNION ALL SELECT 'cat_clasificaciones', 2, count(DISTINCT rating) FROM kept
    UNION ALL SELECT 'cat_paises', 3, count(DISTINCT token) FROM kept_entries WHERE entity = 'country'
    UNION ALL SELECT 'cat_generos', 4, count(DISTINCT token) FROM kept_entries WHERE entity = 'genre'
    UNION ALL SELECT 'personas', 5, count(DISTINCT token) FROM kept_entries WHERE entity = 'person'
    UNION ALL SELECT 'titulos', 6, count(*) FROM kept
    UNION ALL SELECT 'titulo_directores', 7, count(*) FROM kept_pairs WHERE list_name = 'director'
    UNION ALL SELECT 'titulo_actores', 8, count(*) FROM kept_pairs WHERE list_name = 'cast_names'
    UNION ALL SELECT 'titulo_paises', 9, count(*) FROM kept_pairs WHERE list_name = 'country'
    UNION ALL SELECT 'titulo_generos', 10, count(*) FROM kept_pairs WHERE list_name = 'listed_in')"""

CATALOG_NORMALIZE = f"WITH {CATALOG_CTES}, kept AS (FROM records), {_TABLE_SIZE_CTES} SELECT * FROM sizes"

CATALOG_LOAD = f"""
WITH {CATALOG_CTES},
kept AS (
    SELECT records.* FROM records JOIN titles USING (id_titulo, show_id, row_no)
    WHERE id_titulo IN (SELECT id_titulo FROM owners) AND length(show_id) BETWEEN 1 AND 20
      AND show_type = {trim('show_type')} AND length(show_type) BETWEEN 1 AND 20
      AND (rating IS NULL OR length(rating) BETWEEN 1 AND 10)
      AND length(titulo) BETWEEN 1 AND 300 AND release_year BETWEEN 1888 AND 2100
      AND (duracion_valor IS NULL
           OR duracion_valor BETWEEN 1 AND 32767 AND duracion_unidad IN ('min', 'Season', 'Seasons'))
      AND row_no NOT IN (SELECT row_no FROM entries WHERE length(token) > IF(entity = 'person', 200, 100))),
{_TABLE_SIZE_CTES}
SELECT table_name, row_count FROM sizes
UNION ALL SELECT 'v_titulos_planos', count(*) FROM kept
UNION ALL SELECT 'quarantine', count(*) FROM raw_titles WHERE row_no NOT IN (SELECT row_no FROM kept)"""

_FLAT_VIEW_CTES = """
lists AS (SELECT id_titulo, list_name, string_agg(token, ', ' ORDER BY token) AS list FROM pairs GROUP BY ALL),
flat AS (
    SELECT row_no, show_id, types.code AS "type", titulo AS title,
           (SELECT list FROM lists WHERE id_titulo = t.id_titulo AND list_name = 'director') AS director,
           (SELECT list FROM lists WHERE id_titulo = t.id_titulo AND list_name = 'cast_names') AS "cast",
           (SELECT list FROM lists WHERE id_titulo = t.id_titulo AND list_name = 'country') AS country,
           fecha_agregado, anio_estreno AS release_year, ratings.code AS rating,
           duracion_valor || ' ' || duracion_unidad AS duration,
           (SELECT list FROM lists WHERE id_titulo = t.id_titulo AND list_name = 'listed_in') AS listed_in,
           descripcion AS description
    FROM titles AS t JOIN types ON types.id = id_tipo LEFT JOIN ratings ON ratings.id = id_clasificacion)"""

CATALOG_FLAT_VIEW = (
    f"WITH {CATALOG_CTES}, {_FLAT_VIEW_CTES} SELECT * EXCLUDE (row_no) FROM flat"
)

_PASSTHROUGH_COLUMNS = "show_id title director country release_year rating duration listed_in description".split()
_RENAMED_COLUMNS = {
    "show_type": "type",
    "cast_names": "cast",
    "date_added": "fecha_agregado",
}
_CELL_COMPARISON_SQL = " UNION ALL ".join(
    f"""SELECT '{source}' AS column_name, raw_titles.{source}::VARCHAR AS given,
               flat."{_RENAMED_COLUMNS.get(source, source)}"::VARCHAR AS rebuilt, flat.row_no IS NOT NULL AS kept
        FROM raw_titles LEFT JOIN flat ON flat.row_no = raw_titles.row_no"""
    for source in [*_PASSTHROUGH_COLUMNS, *_RENAMED_COLUMNS]
)

CATALOG_ROUND_TRIP_LOSSES = f"""
WITH {CATALOG_CTES}, {_FLAT_VIEW_CTES}
SELECT column_name,
       count(*) FILTER (kept AND given IS NOT DISTINCT FROM rebuilt) AS same_rows,
       count(*) FILTER (kept AND given IS DISTINCT FROM rebuilt AND rebuilt IS NOT NULL) AS changed_rows,
       count(*) FILTER (kept AND given IS NOT NULL AND rebuilt IS NULL) AS lost_rows,
       count(*) FILTER (NOT kept) AS dropped_rows
FROM unnest({[*_PASSTHROUGH_COLUMNS, *_RENAMED_COLUMNS]}) AS names(column_name)
LEFT JOIN ({_CELL_COMPARISON_SQL}) USING (column_name) GROUP BY column_name"""

CATALOG_LINKS_INSERT = f"""
WITH {CATALOG_CTES},
kinds(link_kind, list_name, entity) AS (
    VALUES ('director', 'director', 'person'), ('cast', 'cast_names', 'person'),
           ('country', 'country', 'country'), ('genre', 'listed_in', 'genre')),
judged AS (
    SELECT link.*, owners.id_titulo, members.member_id,
           CASE WHEN owners.id_titulo IS NULL OR members.member_id IS NULL THEN 'unresolved'
                WHEN pairs.token IS NOT NULL THEN 'exists'
                WHEN link_no > min(link_no) OVER (PARTITION BY link.show_id, link_kind, link_name)
                THEN 'exists' ELSE 'inserted' END AS outcome
    FROM title_links AS link
    LEFT JOIN kinds USING (link_kind)
    LEFT JOIN owners ON owners.show_id = link.show_id
    LEFT JOIN members ON members.entity = kinds.entity AND members.token = link_name
    LEFT JOIN pairs
        ON pairs.show_id = link.show_id AND pairs.list_name = kinds.list_name AND pairs.token = link_name)
SELECT link_no, id_titulo, member_id, outcome,
       IF(outcome = 'inserted' AND link_kind = 'cast', credit_order, NULL) AS orden_credito,
       IF(outcome = 'inserted' AND link_kind = 'country', is_primary IS TRUE, NULL) AS es_primario
FROM judged"""

CASCADE_DELETE = f"""
WITH {CATALOG_CTES}, deletes AS (SELECT entity, old_name FROM catalog_edits WHERE edit_kind = 'delete')
SELECT {_BRIDGE_NAME_EXPR} AS table_name, show_id, token AS member_name FROM pairs
WHERE NOT EXISTS (FROM deletes WHERE deletes.entity = 'title' AND old_name = show_id)
  AND NOT EXISTS (FROM deletes WHERE deletes.entity = pairs.entity AND old_name = token)"""

RESTRICTED_DELETE = f"""
WITH {CATALOG_CTES},
codes(entity, code) AS (SELECT 'type', show_type FROM records UNION ALL SELECT 'rating', rating FROM records),
asked AS (
    SELECT entity, old_name, count(*) AS requests FROM catalog_edits
    WHERE edit_kind = 'delete' AND entity IN ('type', 'rating') AND old_name IS NOT NULL GROUP BY ALL),
judged AS (
    SELECT *, EXISTS (FROM codes WHERE entity = asked.entity AND code = old_name) AS known,
           (SELECT count(*) FROM codes WHERE entity = asked.entity AND {trim('code')} = old_name) AS uses
    FROM asked)
SELECT entity, old_name, requests,
       CASE WHEN NOT known THEN 'unknown' WHEN uses > 0 THEN 'blocked' ELSE 'deleted' END AS outcome,
       IF(known, uses, 0) AS blocking_titles
FROM judged"""

CASCADE_REKEY = f"""
WITH {CATALOG_CTES},
ids(entity, old_name, id) AS (
    SELECT 'title', show_id, id_titulo FROM records UNION ALL FROM members WHERE entity = 'person'),
counting AS (
    SELECT entity, old_name, max(id) AS old_id, arg_max(new_id, edit_no) AS new_id
    FROM catalog_edits JOIN ids USING (entity, old_name)
    WHERE edit_kind = 'renumber' AND new_id IS NOT NULL GROUP BY entity, old_name),
applied AS (
    SELECT * FROM counting WHERE NOT EXISTS (FROM ids WHERE entity = counting.entity AND id = new_id)
    QUALIFY count(*) OVER (PARTITION BY entity, new_id) = 1)
SELECT {_BRIDGE_NAME_EXPR} AS table_name, coalesce(title.new_id, id_titulo) AS id_titulo,
       coalesce(person.new_id, member_id) AS id_persona,
       title.new_id IS NOT NULL OR person.new_id IS NOT NULL AS rekeyed
FROM pairs
LEFT JOIN applied AS title ON title.entity = 'title' AND title.old_id = id_titulo
LEFT JOIN applied AS person ON person.entity = 'person' AND person.old_id = member_id
WHERE pairs.entity = 'person'"""

RENAME_CHAIN_RESOLUTION = """
WITH RECURSIVE
renames AS (
    SELECT old_name, arg_max(new_name, edit_no) AS target FROM catalog_edits
    WHERE edit_kind = 'rename' AND entity = 'person' AND new_name IS NOT NULL
    GROUP BY old_name HAVING target <> old_name),
walks(old_name, reached, visited) AS (
    SELECT old_name, target, [old_name] FROM renames
    UNION ALL
    SELECT walks.old_name, target, list_append(visited, reached)
    FROM walks JOIN renames ON renames.old_name = reached WHERE NOT list_contains(visited, reached))
SELECT old_name, reached AS final_name, len(visited) AS hops, reached IS NULL AS is_circular
FROM renames LEFT JOIN (FROM walks WHERE reached NOT IN (SELECT old_name FROM renames)) USING (old_name)"""

PEOPLE_RENAME_MERGE = f"""
WITH {CATALOG_CTES},
renamed AS (
    SELECT member_id, token, coalesce(final_name, token) AS nombre_completo
    FROM members LEFT JOIN ({RENAME_CHAIN_RESOLUTION}) ON old_name = token WHERE entity = 'person')
SELECT first(member_id ORDER BY token <> nombre_completo, member_id) AS id_persona, nombre_completo,
       count(DISTINCT id_titulo) FILTER (list_name = 'director') AS directed,
       count(DISTINCT id_titulo) FILTER (list_name = 'cast_names') AS acted
FROM renamed JOIN pairs USING (member_id, token) WHERE entity = 'person' GROUP BY nombre_completo"""

CATALOG_UPSERT = f"""
WITH {CATALOG_CTES}, {UPDATE_CTES},
merged AS (
    SELECT id_titulo, show_id, 'kept' AS outcome, NULL::BIGINT AS update_no, title, date_added, release_year
    FROM records JOIN owners USING (show_id, id_titulo) ANTI JOIN winners USING (show_id)
    UNION ALL
    SELECT id_titulo, show_id, 'updated', update_no, title, date_added, release_year
    FROM winners JOIN owners USING (show_id)
    UNION ALL
    SELECT (SELECT count(*) FROM records) + row_number() OVER (ORDER BY first_update_no), show_id, 'inserted',
           update_no, title, date_added, release_year
    FROM winners ANTI JOIN owners USING (show_id))
SELECT id_titulo, show_id, outcome, update_no, coalesce({trim('title')}, 'Sin título') AS titulo,
       {date('date_added')} AS fecha_agregado, release_year AS anio_estreno
FROM merged"""

PEOPLE_DIMENSION_EXTEND = f"""
WITH {UPDATE_CTES}, people AS ({CATALOG_PEOPLE})
SELECT *, false AS is_new FROM people
UNION ALL
SELECT (SELECT count(*) FROM people) + row_number() OVER (ORDER BY token), token, true
FROM update_entries ANTI JOIN people ON nombre_completo = token WHERE entity = 'person' GROUP BY token"""

CAST_BRIDGE_CHANGES = f"""
WITH {CATALOG_CTES}, {UPDATE_CTES},
old_cast AS (
    SELECT show_id, token, min(token_no) AS old_order
    FROM entries JOIN owners USING (show_id, id_titulo) SEMI JOIN winners USING (show_id)
    WHERE list_name = 'cast_names' GROUP BY ALL),
new_cast AS (
    SELECT show_id, token, min(token_no) AS new_order FROM update_entries SEMI JOIN winners USING (update_no)
    WHERE list_name = 'cast_names' GROUP BY ALL)
SELECT show_id, token AS nombre_completo,
       CASE WHEN old_order IS NULL THEN 'added' WHEN new_order IS NULL THEN 'removed'
            ELSE 'moved' END AS change_kind,
       old_order, new_order
FROM old_cast FULL JOIN new_cast USING (show_id, token) WHERE old_order IS DISTINCT FROM new_order"""

PERSON_FILMOGRAPHY = f"""
WITH {CATALOG_CTES},
credits AS (
    SELECT token, id_titulo, IF(release_year BETWEEN 1888 AND 2100, release_year, NULL) AS released,
           bool_or(list_name = 'director') AS directs, bool_or(list_name = 'cast_names') AS acts,
           bool_or(list_name = 'cast_names' AND token_no = 1) AS leads
    FROM pairs JOIN records USING (id_titulo) WHERE entity = 'person' GROUP BY ALL)
SELECT token AS nombre_completo, count(*) FILTER (directs) AS directed, count(*) FILTER (acts) AS acted,
       count(*) FILTER (directs AND acts) AS both_roles, count(*) FILTER (leads) AS lead_roles,
       min(released) AS first_year, max(released) AS last_year
FROM credits GROUP BY token"""

GENRE_COUNTRY_COUNTS = f"""
WITH {CATALOG_CTES},
genres AS (SELECT show_id, token AS genre FROM pairs WHERE entity = 'genre'),
origins AS (
    SELECT show_id, token AS country, count(*) OVER (PARTITION BY show_id) AS countries
    FROM pairs WHERE entity = 'country'),
actors AS (SELECT show_id, token AS actor FROM pairs WHERE list_name = 'cast_names')
SELECT genre, country, count(DISTINCT show_id) AS title_count,
       count(DISTINCT show_id) FILTER (countries > 1) AS coproduction_count,
       count(DISTINCT actor) AS actor_count
FROM genres JOIN origins USING (show_id) LEFT JOIN actors USING (show_id) GROUP BY ALL"""

EXPLODE_LISTS = f"WITH {CATALOG_CTES} SELECT row_no, list_name, token_no, show_id, token FROM entries"

CATALOG_FILTERED_READ = f"""
WITH {CATALOG_CTES},
kept AS (
    SELECT id_titulo, show_id, {trim('show_type')} AS show_type,
           coalesce({trim('title')}, 'Sin título') AS titulo, {trim('rating')} AS rating, release_year
    FROM records)
SELECT * FROM kept
WHERE show_type = 'Movie' AND rating IN ('G', 'PG') AND release_year >= 2015
   OR show_type = 'TV Show' AND rating IN ('TV-Y', 'TV-Y7', 'TV-G')"""

HEAD_ROWS_TRIAL = f"""
WITH {CATALOG_CTES},
placed AS (SELECT row_no, show_id, row_number() OVER (ORDER BY row_no) AS place FROM raw_titles),
trials AS (
    SELECT row_limit, count(row_no) AS rows_read, max(row_no) AS last_row_no, count(show_id) AS titles
    FROM (VALUES (50), (5000), (100000)) AS limits(row_limit) LEFT JOIN placed ON place <= row_limit
    GROUP BY row_limit)
SELECT *,
       (SELECT count(DISTINCT token) FROM entries WHERE entity = 'person' AND row_no <= last_row_no) AS people
FROM trials"""

DELETION_ANOMALIES = f"""
WITH {CATALOG_CTES},
doomed AS (SELECT DISTINCT old_name FROM catalog_edits WHERE edit_kind = 'delete' AND entity = 'title')
SELECT entity, token AS member_name, count(DISTINCT show_id) AS title_count
FROM entries LEFT JOIN doomed ON old_name = show_id GROUP BY ALL HAVING count(old_name) = count(*)"""

NEAR_DUPLICATE_TITLES = f"""
WITH {CATALOG_CTES},
actors AS (
    SELECT show_id, token, count(*) OVER (PARTITION BY show_id) AS size
    FROM pairs WHERE list_name = 'cast_names' QUALIFY size >= 4)
SELECT a.show_id AS show_id_a, b.show_id AS show_id_b, count(*)::INTEGER AS shared_names,
       (a.size + b.size - count(*))::INTEGER AS all_names
FROM actors AS a JOIN actors AS b ON a.token = b.token AND a.show_id < b.show_id
GROUP BY a.show_id, b.show_id, a.size, b.size HAVING 5 * shared_names >= 4 * all_names"""
