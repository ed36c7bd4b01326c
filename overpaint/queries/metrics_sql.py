"""DuckDB SQL equivalents of :mod:`overpaint.queries.metrics`, run against views named after the standard tables."""

_CLASS_TASKS = ("style", "artist", "genre")
_TASKS = (*_CLASS_TASKS, "hidden", "heatmap")
_BATCH_KEYS = "run_name, epoch, split, batch_id"
_TOTAL_LOSS = "style_loss + coalesce(artist_loss, 0) + genre_loss + 2 * hidden_loss + 3 * heatmap_loss as total_loss"

_EXAMPLES = """(
select distinct on (score_id) *,
       (list_position(style_logits, list_max(style_logits)) - 1)::integer as style_idx,
       (list_position(artist_logits, list_max(artist_logits)) - 1)::integer as artist_idx,
       (list_position(genre_logits, list_max(genre_logits)) - 1)::integer as genre_idx
from scored_examples
)"""

_PREDICTIONS = f"""(
from (select run_name, epoch, split, unnest(['style', 'artist', 'genre']) as task,
             unnest([style_target, artist_target, genre_target]) as target_idx,
             unnest([style_idx, artist_idx, genre_idx]) as predicted_idx
      from {_EXAMPLES})
where target_idx != -1
)"""

_CLASS_COUNTS = f"""(
select run_name, epoch, split, task, class_idx,
       count(*) filter (target_idx = class_idx) as support,
       count(*) filter (predicted_idx = class_idx) as predicted,
       count(*) filter (target_idx = predicted_idx) as correct,
       2 * correct / (support + predicted) as f1
from (select *, unnest(list_distinct([target_idx, predicted_idx])) as class_idx from {_PREDICTIONS})
group by run_name, epoch, split, task, class_idx
)"""


def _losses_sql(examples_sql: str) -> str:
    class_losses = ", ".join(f"""case when {task}_target != -1 then
                ln(list_sum([exp(z::double - list_max({task}_logits)) for z in {task}_logits]))
                + list_max({task}_logits) - 0.9 * {task}_logits[{task}_target + 1]::double
                - 0.1 * list_avg({task}_logits)
            end as {task}_loss""" for task in _CLASS_TASKS)
    bce_template = "greatest({z}, 0) - {z} * {y} + ln(1 + exp(-abs({z})))"
    return f"""(
select *, {class_losses},
       {bce_template.format(z="hidden_logit::double", y="hidden_target")} as hidden_loss,
       2 * list_sum([pixel[2] / (1 + exp(-pixel[1])) for pixel in pixels])
           / (list_sum([1 / (1 + exp(-pixel[1])) + pixel[2] for pixel in pixels]) + 1e-6) as dice,
       list_avg([{bce_template.format(z="pixel[1]", y="pixel[2]")} for pixel in pixels]) + 1 - dice as heatmap_loss
from (select *, list_zip(heatmap_logits::double[], heatmap_target::double[]) as pixels from {examples_sql})
)"""


def _early_stopping_sql(run_keys: str) -> str:
    return f"""
with losses as (
    select *, row_number() over (partition by {run_keys} order by epoch) as step
    from (select {run_keys}, epoch, metric_value as loss from run_metrics where metric = 'val_total'
          qualify row_number() over (partition by {run_keys}, epoch order by logged_at desc, metric_value) = 1)),
marked as (
    select *, loss < 'inf'::double
              and loss < coalesce(min(loss) over (epochs rows between unbounded preceding and 1 preceding), 'inf')
                  as improved
    from losses
    window epochs as (partition by {run_keys} order by step)),
stalls as (
    select *, step >= 7 and not bool_or(improved) over (partition by {run_keys} order by step rows 6 preceding) as stalled
    from marked)
select {run_keys}, max(epoch) filter (improved) as best_epoch, arg_max(loss, epoch) filter (improved) as best_loss,
       max(epoch) as last_epoch, count(*)::integer as epochs_run, bool_or(stalled) as stopped
from (from stalls qualify step <= coalesce(min(step) filter (stalled) over (partition by {run_keys}), step))
group by {run_keys}
"""


DECODED_PREDICTIONS = f"""
select score_id, style_idx, artist_idx, genre_idx,
       coalesce((select replace(label, '_', ' ') from label_maps where task = 'style' and idx = style_idx), 'unknown')
           as style,
       coalesce((select label from label_maps where task = 'artist' and idx = artist_idx), 'unknown') as artist,
       coalesce((select replace(label, '_', ' ') from label_maps where task = 'genre' and idx = genre_idx), 'unknown')
           as genre,
       hidden_logit > 0 as hidden_detected,
       round(1 / (1 + exp(-hidden_logit::double)), 4) as hidden_confidence,
       if(hidden_detected, hidden_confidence, 1 - hidden_confidence) as verdict_confidence,
       [1 / (1 + exp(-z::double)) for z in heatmap_logits] as heatmap
from {_EXAMPLES}
"""

TASK_METRICS = f"""
select run_name, epoch, split, task, sum(support)::bigint as examples,
       sum(correct) / sum(support) as accuracy, sum(support * f1) / sum(support) as weighted_f1
from {_CLASS_COUNTS}
group by all
"""

CLASS_REPORT = f"""
select run_name, epoch, c.task, class_idx, coalesce(label, 'unknown') as label, support, predicted, correct,
       if(predicted = 0, 0, correct / predicted) as class_precision,
       if(support = 0, 0, correct / support) as class_recall, f1
from {_CLASS_COUNTS} c left join label_maps m on m.task = c.task and idx = class_idx
where split = 'test'
"""

CONFUSION_COUNTS = f"""
select run_name, epoch, task, target_idx, predicted_idx, count(*) as examples,
       count(*) / sum(count(*)) over (partition by run_name, epoch, task, target_idx) as target_share
from {_PREDICTIONS}
where split = 'test'
group by run_name, epoch, task, target_idx, predicted_idx
"""

DETECTION_METRICS = f"""
select run_name, epoch, split,
       count(*) filter (hidden_target = 1) as positives, count(*) filter (hidden_target = 0) as negatives,
       avg(((hidden_logit > 0) = (hidden_target = 1))::integer) as accuracy,
       (sum(mean_rank * hidden_target) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) as auc
from (select *, (rank() over scores + count(*) over scores) / 2 as mean_rank
      from {_EXAMPLES}
      window scores as (partition by run_name, epoch, split order by hidden_logit))
group by run_name, epoch, split
"""

ACCURACY_BY_OPACITY = f"""
select run_name, epoch, (floor(alpha::decimal(9, 4) * 20) * 5)::integer as alpha_band, count(*) as examples,
       count(*) filter (style_idx = style_target) / count(*) as style_accuracy,
       count(*) filter (style_idx != style_target and style_idx = hidden_style_idx) / count(*) as hidden_style_share,
       count(*) filter (hidden_logit > 0) / count(*) as detected_share
from {_EXAMPLES} e join training_pairs p on p.id = e.pair_id
where e.split = 'test'
group by all
"""

DAILY_ACCURACY = f"""
select run_name, split, make_timestamp(epoch_us(scored_at))::date as scored_day, count(*) as examples,
       avg((style_idx = style_target)::integer) as style_accuracy,
       avg((artist_idx = artist_target)::integer) filter (artist_target != -1) as artist_accuracy,
       avg((genre_idx = genre_target)::integer) as genre_accuracy,
       avg(((hidden_logit > 0) = (hidden_target = 1))::integer) as hidden_accuracy
from {_EXAMPLES}
group by all
"""

EXAMPLE_LOSSES = f"""
select score_id, style_loss, artist_loss, genre_loss, hidden_loss, heatmap_loss, dice from {_losses_sql(_EXAMPLES)}
"""

_MEAN_LOSSES = ", ".join(f"avg({task}_loss) as {task}_loss" for task in _TASKS)

BATCH_LOSSES = f"""
select *, {_TOTAL_LOSS}
from (select {_BATCH_KEYS}, count(*) as examples, {_MEAN_LOSSES} from {_losses_sql(_EXAMPLES)} group by all)
"""

_PARTNER_TARGETS = ", ".join(
    f"coalesce(p.{task}_target, e.{task}_target) as {task}_target" for task in _TASKS
)
_WITH_PARTNER_TARGETS = f"""(
select e.* replace ({_PARTNER_TARGETS})
from {_EXAMPLES} e
left join {_EXAMPLES} p
on (p.run_name, p.epoch, p.split, p.batch_id, p.score_id) = (e.run_name, e.epoch, e.split, e.batch_id, e.partner_id)
)"""
_BLENDED_LOSSES = ", ".join(
    f"sum(share * {task}_loss) as {task}_loss" for task in _TASKS
)

MIXUP_LOSSES = f"""
with halves as (
    select {_BATCH_KEYS}, true as own, avg(mix_lambda) as share, {_MEAN_LOSSES} from {_losses_sql(_EXAMPLES)} group by all
    union all
    select {_BATCH_KEYS}, false, 1 - avg(mix_lambda), {_MEAN_LOSSES} from {_losses_sql(_WITH_PARTNER_TARGETS)} group by all)
select *, {_TOTAL_LOSS}
from (select {_BATCH_KEYS}, max(share) filter (own) as mix_lambda, {_BLENDED_LOSSES} from halves group by all)
"""

EPOCH_LOSSES = f"""
select run_name, epoch, split || '_' || replace(part, '_loss', '') as metric,
       avg(loss) as metric_value, count(*) as batches
from (unpivot ({MIXUP_LOSSES}) on columns('_loss$') into name part value loss)
where split in ('train', 'val')
group by all
"""

EARLY_STOPS = _early_stopping_sql("run_id")

_TRIAL_SETTINGS = ", ".join(
    f"""(select metric_value from run_metrics m
         where m.study_id = t.study_id and m.run_id = t.run_id and metric = 'param_{name}'
         order by logged_at desc, metric_value limit 1) as {name}"""
    for name in (
        "lr",
        "weight_decay",
        "freeze_layers",
        "dropout",
        "w_hidden",
        "w_heatmap",
    )
)

BEST_TRIALS = f"""
select study_id, run_id, (select count(distinct m.run_id) from run_metrics m where m.study_id = t.study_id) as trials,
       best_loss, best_epoch, {_TRIAL_SETTINGS}
from (from ({_early_stopping_sql("study_id, run_id")})
      where study_id is not null and best_loss is not null
      qualify row_number() over (partition by study_id order by best_loss, run_id) = 1) t
"""
