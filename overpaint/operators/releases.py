"""Summary statistics for a release (a published gold table)."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from overpaint.functions.text import null_to_empty, top_level_dir
from overpaint.operators.audit import rollup_by_style
from overpaint.operators.cleaning import is_eligible
from overpaint.schemas import SPLITS, UNMAPPED_INDEX
from overpaint.settings import CleaningRules


def split_balance(works_df: DataFrame) -> DataFrame:
    """Count rows in each split, rows with an unmapped artist and distinct labels, per style and overall."""
    agg_exprs = [
        "count_if(present) as works",
        *(f"count_if(split = '{split}') as {split}_rows" for split in SPLITS),
        f"count_if(split not in {SPLITS}) as other_rows",
        f"count_if(artist_idx = {UNMAPPED_INDEX}) as unmapped_artist_rows",
        # Wrap labels in a struct so that null counts as a distinct value.
        "count(distinct if(present, struct(artist), null)) as artists",
        "count(distinct if(present, struct(primary_genre), null)) as genres",
    ]
    labels_df = works_df.select(
        "style", "split", "artist_idx", "artist", "primary_genre"
    )
    return rollup_by_style(labels_df, [F.expr(agg_expr) for agg_expr in agg_exprs])


def artist_profiles(works_df: DataFrame, vocabularies_df: DataFrame) -> DataFrame:
    """Return the class index, work count, styles and genres of every artist in a release or its vocabulary."""
    artist_works_df = works_df.select(
        null_to_empty("artist").alias("artist"),
        "style",
        null_to_empty("primary_genre").alias("genre"),
    )
    artist_vocab_df = vocabularies_df.filter("task = 'artist'").selectExpr(
        "label as artist", "idx"
    )

    def concat_distinct(col_name: str) -> str:
        return f"replace(array_join(sort_array(collect_set({col_name})), ', '), '_', ' ') as {col_name}s"

    return (
        artist_works_df.unionByName(artist_vocab_df, allowMissingColumns=True)
        .groupBy("artist")
        .agg(
            F.expr(f"coalesce(min(idx), {UNMAPPED_INDEX}) as artist_idx"),
            F.expr("count(genre) as works"),
            F.expr(concat_distinct("style")),
            F.expr(concat_distinct("genre")),
        )
    )


def style_funnel(
    bronze_df: DataFrame, silver_df: DataFrame, gold_df: DataFrame, rules: CleaningRules
) -> DataFrame:
    """Count the rows remaining per style after each stage, from bronze to the gold splits."""
    style = top_level_dir("filename").alias("style")
    eligible = is_eligible(rules)
    # Deduplication keeps the smallest filename per hash, and the style can be derived from the filename alone.
    deduplicated_df = (
        bronze_df.filter(eligible)
        .groupBy("phash")
        .agg(F.expr("min(filename) as filename"))
    )
    stage_dfs = [
        bronze_df.select(style, F.expr("true as bronze"), eligible.alias("certain")),
        deduplicated_df.select(style, F.expr("true as deduplicated")),
        silver_df.selectExpr("style", "true as silver"),
        gold_df.selectExpr("style", "true as gold", "style_idx", "split"),
    ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), stage_dfs
    )
    stages = ("bronze", "certain", "deduplicated", "silver", "gold")
    return combined_df.groupBy("style").agg(
        *(F.expr(f"count_if({stage}) as {stage}_rows") for stage in stages),
        F.expr("min(style_idx) as style_idx"),
        *(F.expr(f"count_if(split = '{split}') as {split}_rows") for split in SPLITS),
    )
