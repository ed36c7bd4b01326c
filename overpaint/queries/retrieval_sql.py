"""DuckDB SQL equivalents of :mod:`overpaint.queries.retrieval`, run against views named after the standard tables."""

from overpaint.queries.catalog_sql import ARTIST_PROFILES

_VALID_EMBEDDING_FILTER = """len(embedding) = 384 and len([x for x in embedding if isfinite(x)]) = 384
             and len([x for x in embedding if x != 0]) > 0"""
_REQUESTS = "(select distinct on (request_id) * from context_requests)"
_VOCABULARY_ENTRIES = """(
select task || '-' || idx as chunk_id, task, label, if(task = 'artist', label, replace(label, '_', ' ')) as name
from label_maps
)"""

CHUNKS = f"""
select chunk_id, task as kind,
       case task when 'artist' then name end as artist,
       case task when 'style' then name when 'artist' then styles end as style,
       case task when 'genre' then name when 'artist' then genres end as genre,
       case task
           when 'style' then name || ' is an art movement represented by '
               || (select count(*) from released_works w where w.style = label) || ' paintings in the collection. '
               || 'Works in the ' || name || ' style share distinctive visual characteristics and historical '
               || 'significance.'
           when 'genre' then name || ' is a genre of painting that encompasses works focused on specific subject '
               || 'matter and artistic traditions.'
           else name || ' is a painter with ' || works || ' works in the collection. Their work spans the following '
               || 'styles: ' || styles || '. Their paintings cover genres including ' || genres || '.'
       end as text
from {_VOCABULARY_ENTRIES} left join ({ARTIST_PROFILES}) p on p.artist = label
"""

INDEX_RECORDS = f"""
select chunk_id, write_id, text, unnest(metadata), embedding
from (from chunk_writes
      where {_VALID_EMBEDDING_FILTER}
      qualify row_number() over (partition by chunk_id order by written_at desc, write_id desc) = 1)
"""

STALE_CHUNKS = f"""
select chunk_id,
       case when task is null then 'orphan' when write_id is null then 'missing' else 'renamed' end as issue,
       name as expected_name,
       case kind when 'artist' then artist when 'style' then style when 'genre' then genre end as indexed_name
from {_VOCABULARY_ENTRIES} full join ({INDEX_RECORDS}) using (chunk_id)
where (indexed_name = name) is not true
"""

QUERY_TEXTS = f"""
select request_id,
       concat_ws(' ', nullif(nullif(artist, ''), 'unknown'), nullif(style, ''), nullif(genre, '')) as query_text
from {_REQUESTS}
"""

NEAREST_CHUNKS = f"""
select request_id, row_number() over (partition by request_id order by score desc, chunk_id)::integer as hit_rank, hit.*
from (select request_id, embedding::double[] as asked from {_REQUESTS} where {_VALID_EMBEDDING_FILTER}),
     lateral (select chunk_id, round(list_cosine_similarity(asked, embedding::double[]), 12) as score,
                     coalesce(text, '') as text, coalesce(artist, '') as artist,
                     coalesce(style, '') as style, coalesce(genre, '') as genre
              from ({INDEX_RECORDS})
              order by score desc, chunk_id
              limit 5) hit
"""

_BLOCKS = f"""
select request_id, count(hit_rank)::integer as hits,
       coalesce(string_agg(format('- {{}} (relevance: {{:.2f}})', text, score), chr(10) order by hit_rank),
                'No additional context available.') as context,
       arg_min(chunk_id, hit_rank) as best_chunk_id, max(score) as best_score
from (select request_id from {_REQUESTS}) left join ({NEAREST_CHUNKS}) using (request_id)
group by request_id
"""

CONTEXT_BLOCKS = f"select request_id, hits, context from ({_BLOCKS})"

CONTEXT_ANSWERS = f"from ({QUERY_TEXTS}) join ({_BLOCKS}) using (request_id)"

PROMPTS = f"""
select request_id,
       concat_ws(chr(10),
           'You are an art historian analyzing a painting. Based on the model''s predictions and the retrieved art '
               || 'history context, write a concise, grounded narrative about this painting.',
           '',
           'Model predictions:',
           concat('- Style: ', style),
           concat('- Artist: ', artist),
           concat('- Genre: ', genre),
           '- Hidden layer: ' || if(has_hidden, 'a hidden painting was detected beneath the surface',
                                                'no hidden painting was detected'),
           format('- Confidence: {{:.1f}}%', 100 * confidence),
           '',
           'Retrieved art history context:',
           context,
           '',
           'Write a 3-4 sentence narrative that connects the model''s findings with the historical context. '
               || 'If a hidden painting was detected, discuss what this might mean historically.') as prompt
from {_REQUESTS} join ({CONTEXT_BLOCKS}) using (request_id)
"""
