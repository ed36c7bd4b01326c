"""DuckDB SQL equivalents of :mod:`overpaint.queries.datasets`, run against views named after the standard tables."""


def _is_readable_sql(image_col: str) -> str:
    return f"""coalesce({image_col}.height >= 1 and {image_col}.width >= 1 and {image_col}.channels in (1, 3, 4) and
                        octet_length({image_col}.data) = {image_col}.height::hugeint * {image_col}.width * {image_col}.channels,
                        false)"""


PICTURE_COVERAGE = f"""
with budget as (select 4 * count(*) as pairs, pairs * 8 // 10 as train, pairs // 10 as val from released_works),
splits as (select unnest(['train', 'val', 'test']) as split,
                  unnest([train, val, pairs - train - val]) as pair_budget,
                  unnest([0, train, train + val]) as first_id
           from budget)
select split, count(filename) as works,
       count(*) filter ({_is_readable_sql("image")}) as readable,
       count(path) - readable as damaged,
       count(filename) - count(path) as missing,
       readable >= 2 as can_pair, pair_budget, first_id
from splits left join released_works using (split) left join artwork_images on path = filename
group by split, pair_budget, first_id
"""

PAIR_LEAKS = """
with sides as (
    select id, 'top' as side, split, top_source as source,
           top_style_idx as style_idx, top_artist_idx as artist_idx, top_genre_idx as genre_idx
    from training_pairs
    union all
    select id, 'hidden', split, hidden_source, hidden_style_idx, hidden_artist_idx, hidden_genre_idx
    from training_pairs where hidden_source is not null)
select id, side, s.split, source,
       case when count(w.filename) = 0 then 'unknown_source'
            when not bool_or(w.split = s.split) then 'wrong_split'
            when bool_or(w.split != s.split) then 'shared_source'
            when bool_or(w.style_idx = s.style_idx and w.artist_idx = s.artist_idx and w.genre_idx = s.genre_idx)
                 is not true then 'stale_labels' end as issue,
       count(w.filename) as listings
from sides s left join released_works w on w.filename = s.source
group by id, side, s.split, source
having issue is not null
"""

MASK_COVERAGE = f"""
select split, alpha_band, count(*) as pairs,
       count(*) filter (coverage = 0) as empty_masks, count(*) filter (coverage = 1) as full_masks,
       avg(coverage) as mean_coverage
from (select split, (floor(alpha::decimal(9, 4) * 20) * 5)::integer as alpha_band,
             list_avg([(digits[first] >= '8')::integer for first in range(1, len(digits), 2 * mask_image.channels)])
                 as coverage
      from (select *, hex(mask_image.data) as digits from training_pairs where {_is_readable_sql("mask_image")}))
group by all
"""

MANIFEST_TARGETS = """
select id, split, top_source, alpha,
       split || '/composite/' || filename as composite_path, split || '/mask/' || mask as mask_path,
       top_style_idx as style_target, top_artist_idx as artist_target, top_genre_idx as genre_target,
       (hidden_source is not null)::integer as hidden_target
from training_pairs
"""
