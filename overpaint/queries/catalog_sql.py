"""DuckDB reference queries for :mod:`overpaint.queries.catalog`, over views named after the standard tables."""

_COLUMNS = (
    "filename, artist, genre, description, phash, width, height, genre_count, subset"
)
_DEDUP_ORDER = (
    "filename, artist, genre, description, width, height, genre_count, subset"
)
_VALID_SIZE_FILTER = "width between 200 and 10000 and height between 200 and 10000"
_STYLE = "string_split(filename, '/')[1]"


def _silver_sql(catalog: str) -> str:
    return rf"""
select filename,
       {_STYLE} as style,
       regexp_replace(trim(artist, ' '), '[ \t\n\x0B\f\r]+', ' ', 'g') as artist,
       regexp_replace(string_split(regexp_replace(genre, '[\[\]'']', '', 'g'), ',')[1], '^ | $', '', 'g')
           as primary_genre,
       description, phash, width, height, genre_count, subset
from (select * from {catalog}
      where subset != 'uncertain artist'
      qualify row_number() over (partition by phash order by {_DEDUP_ORDER}) = 1)
where {_VALID_SIZE_FILTER}
"""


def _parse_integer_sql(field: str) -> str:
    return f"case when regexp_full_match({field}, '[+-]?[0-9]+') then try_cast({field} as integer) end"


def _lines_sql(deliveries: str) -> str:
    return rf"""
select *,
       [case when regexp_full_match(field, '"(?:[^"]|"")*"') then replace(field[2:-2], '""', '"') else field end
        for field in regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] as fields
from (select delivery_id, path, generate_subscripts(lines, 1)::integer as line_no, unnest(lines) as line_text
      from (select *, regexp_split_to_array(content, '\r?\n') as lines from {deliveries} where content is not null))
"""


def _records_sql(deliveries: str) -> str:
    return f"""
select delivery_id, line_no, path, line_text, fields,
       nullif(fields[1], '') as filename, nullif(fields[2], '') as artist, nullif(fields[3], '') as genre,
       nullif(fields[4], '') as description, nullif(fields[5], '') as phash,
       {_parse_integer_sql("fields[6]")} as width, {_parse_integer_sql("fields[7]")} as height, {_parse_integer_sql("fields[8]")} as genre_count,
       nullif(fields[9], '') as subset
from ({_lines_sql(deliveries)})
where line_no > 1 and trim(line_text, ' ') != ''
"""


_CURRENT_DELIVERIES = """(
select *, count(*) over (partition by path) - 1 as replaced
from catalog_files
where content is not null
qualify row_number() over (partition by path order by delivered_at desc, delivery_id desc) = 1
)"""

LANDED_FILES = f"""
select path, delivery_id, strlen(content) as size_bytes, sha256(content) as sha256, replaced from {_CURRENT_DELIVERIES}
"""

CURRENT_RECORDS = f"select {_COLUMNS} from ({_records_sql(_CURRENT_DELIVERIES)})"

ALL_DELIVERED_RECORDS = f"""
select delivery_id, line_no, path, {_COLUMNS}, {_STYLE} as styles, '1.0' as schema_version
from ({_records_sql("catalog_files")})
"""

HEADER_FINDINGS = f"""
with unmarked as (select * replace (regexp_replace(content, '^' || chr(65279), '') as content) from catalog_files),
lines as ({_lines_sql("unmarked")}),
headers as (select delivery_id, path, fields as header, string_split('{_COLUMNS}', ', ') as expected
            from lines where line_no = 1),
records as (select delivery_id, fields from lines where line_no > 1 and trim(line_text, ' ') != ''),
cells as (select delivery_id, name, fields[list_position(header, name)] as cell
          from (select *, unnest(['width', 'height', 'genre_count']) as name
                from headers join records using (delivery_id))),
faults as (select delivery_id, list(distinct name) as faulty
           from cells where cell != '' and {_parse_integer_sql("cell")} is null group by all),
sizes as (select delivery_id, count(*) as records from records group by all)
select delivery_id, path,
       coalesce(array_to_string([n for n in expected if not list_contains(header, n)], ','), '') as missing_columns,
       coalesce(array_to_string([n for n in header if not list_contains(expected, n)], ','), '') as unexpected_columns,
       coalesce(array_to_string([n for n in expected if list_contains(faulty, n)], ','), '') as mistyped_columns,
       missing_columns = '' and mistyped_columns = '' as schema_valid,
       header[1:9] = expected as in_order,
       coalesce(records, 0) as records
from headers left join faults using (delivery_id) left join sizes using (delivery_id)
"""

MALFORMED_RECORDS = f"""
select delivery_id, line_no,
       case when len(fields) != 9 then 'field_count'
            when (fields[6] != '' and width is null) or (fields[7] != '' and height is null)
                 or (fields[8] != '' and genre_count is null) then 'bad_integer'
            when '' in (fields[1], fields[2], fields[5], fields[6], fields[7], fields[9]) then 'required_null'
       end as reason,
       len(fields)::integer as field_count, line_text
from ({_records_sql("catalog_files")})
where reason is not null
"""

UNSEEN_RECORDS = f"{CURRENT_RECORDS} except select {_COLUMNS} from artworks"

QUALITY_REPORT = f"""
select count(*) as record_count,
       count(distinct [phash]) as unique_phash_count,
       count(*) - count(distinct [phash]) as duplicate_phash_count,
       min(width) as min_width, max(width) as max_width, round(avg(width))::integer as avg_width,
       min(height) as min_height, max(height) as max_height, round(avg(height))::integer as avg_height,
       count(distinct artist) as unique_artists,
       count(distinct [{_STYLE}]) as unique_styles,
       count(distinct [genre]) as unique_genre_strings,
       count(*) filter (genre_count > 1) as multi_genre_entries
from artworks
"""

NULL_COUNTS = """
select column_name, null_rows, column_name in ('filename', 'artist', 'phash', 'width', 'height', 'subset') as required
from (unpivot (select count(*) - count(columns(*)) from artworks) on columns(*) into name column_name value null_rows)
where null_rows > 0
"""

RANKED_DISTRIBUTIONS = f"""
select *, row_number() over (partition by dimension order by row_count desc, label nulls first) as size_rank
from (select 'style' as dimension, {_STYLE} as label, count(*) as row_count from artworks group by 2
      union all
      select 'subset', subset, count(*) from artworks group by 2)
"""

DUPLICATE_HASH_GROUPS = f"""
select phash, count(*) as row_count,
       count(distinct filename) as filenames, count(distinct artist) as artists, count(distinct {_STYLE}) as styles,
       min(filename) as first_filename, count(*) filter ({_VALID_SIZE_FILTER}) as good_size_rows
from artworks
group by phash
having count(*) > 1
"""

SILVER = _silver_sql("artworks")

CLEANING_COUNTS = f"""
select (select count(*) from artworks) as bronze_rows,
       (select count(*) from artworks where subset != 'uncertain artist') as certain_rows,
       (select count(distinct [phash]) from artworks where subset != 'uncertain artist') as deduplicated_rows,
       count(*) as silver_rows,
       count(distinct [style]) as styles, count(distinct [artist]) as artists, count(distinct [primary_genre]) as genres
from ({SILVER})
"""

REJECTED_ROWS = f"""
select {_COLUMNS}, 'subset' as reason, null::varchar as survivor_filename
from artworks
where subset is null or subset = 'uncertain artist'
union all
select {_COLUMNS}, if(place > 1, 'duplicate', 'size'), if(place > 1, survivor, null)
from (select *, row_number() over rivals as place, first_value(filename) over rivals as survivor
      from artworks
      where subset != 'uncertain artist'
      window rivals as (partition by phash order by {_DEDUP_ORDER}))
where place > 1 or ({_VALID_SIZE_FILTER}) is not true
"""

SILVER_CHANGES = f"""
with before as ({SILVER}),
after as ({_silver_sql(f"(select {_COLUMNS} from artworks union all {CURRENT_RECORDS})")})
select *, if(exists (from before b where b.phash is not distinct from a.phash), 'update', 'insert') as change
from (from after except from before) a
union all
select *, 'delete' from before b where not exists (from after a where a.phash is not distinct from b.phash)
"""

SILVER_PREVIEW = f"""
select row_number() over (order by filename, phash)::integer as row_no, * from ({SILVER}) qualify row_no <= 5
"""

VOCABULARIES = f"""
with silver as ({SILVER})
select task, (row_number() over (partition by task order by label nulls first) - 1)::integer as idx, label, works
from (select 'style' as task, style as label, count(*) as works from silver group by 2
      union all select 'genre', primary_genre, count(*) from silver group by 2
      union all select 'artist', artist, count(*) from silver group by 2 having count(*) >= 10)
"""

ENCODED_LABELS = f"""
select phash, filename,
       coalesce((select min(idx) from label_maps where task = 'style' and label = coalesce(style, '')), -1)
           as style_idx,
       coalesce((select min(idx) from label_maps where task = 'artist' and label = coalesce(artist, '')), -1)
           as artist_idx,
       coalesce((select min(idx) from label_maps where task = 'genre' and label = coalesce(primary_genre, '')), -1)
           as genre_idx
from ({SILVER})
"""

VOCABULARY_DRIFT = f"""
select task, label, old_idx, new_idx,
       case when old_idx is null then 'added' when new_idx is null then 'removed'
            when old_idx = new_idx then 'same' else 'moved' end as status
from (select task, label, min(idx) as old_idx from label_maps group by all)
full join (select task, coalesce(label, '') as label, min(idx) as new_idx from ({VOCABULARIES}) group by all)
using (task, label)
"""

PUBLISHED_WORKS = """
select filename, coalesce(artist, '') as artist, coalesce(description, '') as description, split,
       style_idx, artist_idx, genre_idx,
       (select label from label_maps where task = 'style' and idx = style_idx) as style_label,
       (select label from label_maps where task = 'artist' and idx = artist_idx) as artist_label,
       (select label from label_maps where task = 'genre' and idx = genre_idx) as genre_label
from released_works
where split in ('train', 'val', 'test')
"""

SPLIT_BALANCE = """
select grouping(style) = 1 as is_total, style, count(*) as works,
       count(*) filter (split = 'train') as train_rows,
       count(*) filter (split = 'val') as val_rows,
       count(*) filter (split = 'test') as test_rows,
       count(*) filter (split not in ('train', 'val', 'test')) as other_rows,
       count(*) filter (artist_idx = -1) as unmapped_artist_rows,
       count(distinct [artist]) as artists, count(distinct [primary_genre]) as genres
from released_works
group by rollup (style)
"""

ARTIST_PROFILES = """
with works as (select coalesce(artist, '') as artist, style, coalesce(primary_genre, '') as genre from released_works)
select artist, coalesce(idx, -1) as artist_idx, coalesce(works, 0) as works,
       coalesce(styles, '') as styles, coalesce(genres, '') as genres
from (select artist, count(*) as works,
             replace(string_agg(distinct style, ', ' order by style), '_', ' ') as styles,
             replace(string_agg(distinct genre, ', ' order by genre), '_', ' ') as genres
      from works group by artist)
full join (select label as artist, min(idx) as idx from label_maps where task = 'artist' group by label) using (artist)
"""
