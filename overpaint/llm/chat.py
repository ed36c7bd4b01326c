"""Normalize conversations from various layouts into turns, and format turns as training text with a loss mask.

A record's layout is detected by its schema fingerprint: a hash of its nested field paths, limited to those required by
the known layouts. Extra fields and field order are ignored. The fingerprint selects a :class:`ChatLayout`, which only
declares the fields that hold roles and texts. A record with fields from several layouts is fingerprinted against each
one, and the first full match is used. All transformations use built-in Spark functions.
"""

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


@dataclass(frozen=True)
class FixedRoleTurn:
    """A turn with a fixed ``role``, built by joining the non-empty ``texts`` fields with a blank line."""

    role: str
    texts: tuple[str, ...]
    # Optional turns are omitted when empty. Required turns must have their first field, but may be empty.
    optional: bool = False


@dataclass(frozen=True)
class MessageList:
    """A message array at ``path`` with one turn per element. ``role`` and ``text`` name the fields to read."""

    path: str
    role: str
    text: str


@dataclass(frozen=True)
class IndexedTurn:
    """A record that holds a single turn. ``turn`` names the field with its index in the conversation."""

    turn: str
    role: str
    text: str


@dataclass(frozen=True)
class ChatLayout:
    """A mapping from the fields of a record format to turns. Nested field paths use dot notation."""

    name: str
    parts: tuple[FixedRoleTurn | MessageList | IndexedTurn, ...]


_SYSTEM = FixedRoleTurn("system", ("system",), optional=True)
# Common layouts of published instruction and chat datasets.
LAYOUTS = (
    ChatLayout("turn_rows", (IndexedTurn("turn", "role", "text"),)),
    ChatLayout("messages", (_SYSTEM, MessageList("messages", "role", "content"))),
    ChatLayout("speakers", (_SYSTEM, MessageList("conversations", "from", "value"))),
    ChatLayout(
        "instruction_output",
        (
            _SYSTEM,
            FixedRoleTurn("user", ("instruction", "input")),
            FixedRoleTurn("assistant", ("output",)),
        ),
    ),
    ChatLayout(
        "instruction_response",
        (
            _SYSTEM,
            FixedRoleTurn("user", ("instruction", "context")),
            FixedRoleTurn("assistant", ("response",)),
        ),
    ),
    ChatLayout(
        "prompt_completion",
        (
            _SYSTEM,
            FixedRoleTurn("user", ("prompt",)),
            FixedRoleTurn("assistant", ("completion",)),
        ),
    ),
    ChatLayout(
        "prompt_response",
        (
            _SYSTEM,
            FixedRoleTurn("user", ("prompt",)),
            FixedRoleTurn("assistant", ("response",)),
        ),
    ),
    ChatLayout(
        "question_answer",
        (
            _SYSTEM,
            FixedRoleTurn("user", ("question", "context")),
            FixedRoleTurn("assistant", ("answer",)),
        ),
    ),
    ChatLayout(
        "request_log",
        (
            MessageList("request.messages", "role", "content"),
            FixedRoleTurn("assistant", ("reply.content",)),
        ),
    ),
)
# Aliases for the user and assistant roles in message lists. Other roles pass through unchanged.
ROLE_ALIASES = {
    "human": "user",
    "prompter": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``start``, role, ``divider``, text and ``end``.

    Roles and texts are escaped by doubling backslashes and inserting one after each control token's first character.
    This prevents content from ending a turn or spoofing another role, and is fully reversible.
    """

    start: str = "<|start|>"
    divider: str = "<|text|>"
    end: str = "<|end|>"
    # Strings that common tokenizers treat as control tokens.
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<|endoftext|>",
        "<|im_start|>",
        "<|im_end|>",
    )
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        markers = (self.start, self.divider, self.end)
        if any(len(token) < 2 or "\\" in token for token in (*markers, *self.reserved)):
            raise ValueError(
                "A control string needs two characters or more, and no backslash"
            )
        if any(left[0] in right[1:] for left in markers for right in markers) or any(
            left.startswith(right) or right.startswith(left)
            for left, right in combinations(markers, 2)
        ):
            raise ValueError("The three markers must not be able to overlap")

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control tokens in ``text``."""
        control_tokens = (self.start, self.divider, self.end, *self.reserved)
        first_char_pattern = "|".join(
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in control_tokens
        )
        return F.regexp_replace(text, rf"\\|{first_char_pattern}", r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def normalize_turns(
    records: DataFrame, id_col: str = "conv_id", layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Normalize records to ``conv_id, layout, turn, role, text`` rows, detecting the layout from the schema.

    Null roles and texts become empty strings, and null or empty message lists produce no turns. Duplicate rows are
    kept, and columns outside the layout are dropped. Raises ``ValueError`` if no layout matches the schema.
    """
    by_fingerprint = _index_layouts_by_fingerprint(layouts)
    paths = set(field_paths(records.schema))
    matches = (
        by_fingerprint.get(fingerprint(paths & scope))
        for scope in _fingerprint_scopes(layouts)
    )
    if not (layout := next(filter(None, matches), None)):
        raise ValueError(f"No layout fits the fields {sorted(paths)}")

    def resolve_column(path: str) -> Column:
        return F.col(".".join(f"`{name}`" for name in path.split(".")))

    def get_value(path: str) -> Column:
        return (resolve_column(path) if path in paths else F.lit(None)).cast("string")

    def get_messages(part: MessageList) -> Column:
        return F.transform(
            resolve_column(part.path),
            lambda item: _message_struct(item[part.role], item[part.text]),
        )

    turns = _extract_turns(layout, get_value, get_messages)
    return records.select(
        F.col(id_col).alias("conv_id"),
        F.lit(layout.name).alias("layout"),
        F.inline(turns),
    )


def normalize_json_turns(
    records: DataFrame,
    json_col: str = "record",
    id_col: str = "conv_id",
    layouts: Sequence[ChatLayout] = LAYOUTS,
) -> DataFrame:
    """Normalize JSON strings as in :func:`normalize_turns`, detecting the layout separately for each record.

    A null, malformed or unrecognised record produces one row in which every column except ``conv_id`` is null, so
    invalid records can be counted before they are filtered out.
    """

    def get_value(
        path: str, data_type: str = "string", source: Column | str = "record"
    ) -> Column:
        return F.try_variant_get(source, f"$.{path}", data_type)

    def has_path(path: str) -> Column:
        outer, _, inner = path.partition("[].")
        if not inner:
            return get_value(path, "variant").isNotNull()
        return F.exists(
            get_value(outer, "array<variant>"),
            lambda item: get_value(inner, "variant", item).isNotNull(),
        )

    def get_messages(part: MessageList) -> Column:
        items = get_value(part.path, "array<variant>")
        return F.transform(
            items,
            lambda item: _message_struct(
                get_value(part.role, source=item), get_value(part.text, source=item)
            ),
        )

    def fingerprint_within(scope: set[str]) -> Column:
        return F.sha2(
            F.concat_ws(
                "\n", *(F.when(has_path(path), path) for path in sorted(scope))
            ),
            256,
        )

    layout_names = {
        digest: layout.name
        for digest, layout in _index_layouts_by_fingerprint(layouts).items()
    }
    detected_layout = F.coalesce(
        *(
            _map_lookup(layout_names, fingerprint_within(scope))
            for scope in _fingerprint_scopes(layouts)
        )
    )
    turns = F.coalesce(
        *(
            F.when(
                F.col("layout") == layout.name,
                _extract_turns(layout, get_value, get_messages),
            )
            for layout in layouts
        )
    )
    parsed = records.select(
        F.col(id_col).alias("conv_id"), F.try_parse_json(json_col).alias("record")
    )
    return parsed.withColumn("layout", detected_layout).select(
        "conv_id", "layout", F.inline_outer(turns)
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Apply a chat template to ``conv_id, turn, role, text`` rows, returning ``conv_id, part, text, loss_spans``.

    ``loss_spans`` holds the end-exclusive code point offsets of the trained roles' texts. Each conversation produces
    one row, unless its turn indices reach ``turns_per_part``, in which case it is split into parts that separate tasks
    can process. Turns with the same index are all kept, ordered by role and text. Turns with a null index go in a final
    part whose ``part`` is null. Null roles and texts are treated as empty, and rows with a null ``conv_id`` form one
    conversation. Texts are never truncated, extra columns are ignored, and empty input produces no rows.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    rendered = turns.select(
        "conv_id",
        "turn",
        F.expr(f"turn div {turns_per_part}").alias("part"),
        role.isin(*template.trained_roles).alias("trained"),
        F.concat(
            F.lit(template.start), template.escape(role), F.lit(template.divider)
        ).alias("head"),
        template.escape(text).alias("body"),
    )
    turn_window = Window.partitionBy("conv_id", "part").orderBy("turn", "head", "body")
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    body_end = F.sum(F.length("head") + F.length("body") + len(template.end)).over(
        cumulative_window
    ) - len(template.end)
    segment = F.struct(
        "end", F.concat("head", "body", F.lit(template.end)).alias("piece")
    )
    span = F.struct((F.col("end") - F.length("body")).alias("start"), "end")
    return (
        rendered.withColumn("end", body_end)
        .groupBy("conv_id", "part")
        .agg(
            F.array_join(F.sort_array(F.collect_list(segment))["piece"], "").alias(
                "text"
            ),
            F.sort_array(F.collect_list(F.when(F.col("trained"), span))).alias(
                "loss_spans"
            ),
        )
    )


def parse_turns(text: Column | str, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a formatted conversation back into the original ``role`` and ``text`` of each turn."""

    def parse_turn(segment: Column) -> Column:
        header, body = (
            F.substring_index(segment, template.divider, side) for side in (1, -1)
        )
        role = F.substr(header, F.lit(len(template.start) + 1))
        return F.struct(
            template.unescape(role).alias("role"), template.unescape(body).alias("text")
        )

    return F.transform(
        F.array_remove(F.split(text, re.escape(template.end)), ""), parse_turn
    )


def extract_loss_text(
    text: Column | str,
    loss_spans: Column | str,
    template: ChatTemplate = ChatTemplate(),
) -> Column:
    """Extract the text covered by ``loss_spans``, unescaped and concatenated without a separator."""

    def extract_span(span: Column) -> Column:
        return template.unescape(
            F.substr(text, span["start"] + 1, span["end"] - span["start"])
        )

    return F.array_join(F.transform(loss_spans, extract_span), "")


def field_paths(data_type: DataType, path: str = "") -> Iterator[str]:
    """Yield the path of each leaf field in a nested type, such as ``messages[].role``."""
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from field_paths(
                field.dataType, f"{path}.{field.name}" if path else field.name
            )
    elif isinstance(data_type, ArrayType):
        yield from field_paths(data_type.elementType, f"{path}[]")
    else:
        yield path


def fingerprint(paths: Iterable[str]) -> str:
    """Return an order-independent hash of a set of field paths."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def _required_paths(layout: ChatLayout) -> set[str]:
    paths = set()
    for part in layout.parts:
        if isinstance(part, MessageList):
            paths |= {f"{part.path}[].{part.role}", f"{part.path}[].{part.text}"}
        elif isinstance(part, IndexedTurn):
            paths |= {part.turn, part.role, part.text}
        elif not part.optional:
            paths.add(part.texts[0])
    return paths


def _index_layouts_by_fingerprint(
    layouts: Sequence[ChatLayout],
) -> dict[str, ChatLayout]:
    return {
        fingerprint(_required_paths(layout)): layout for layout in reversed(layouts)
    }


def _fingerprint_scopes(layouts: Sequence[ChatLayout]) -> list[set[str]]:
    """Return the path sets to fingerprint a record against, in priority order."""
    required_paths = [_required_paths(layout) for layout in layouts]
    return [set().union(*required_paths), *required_paths]


def _extract_turns(
    layout: ChatLayout,
    get_value: Callable[[str], Column],
    get_messages: Callable[[MessageList], Column],
) -> Column:
    """Build a record's array of turns using the given field and message list accessors."""
    if isinstance(first_part := layout.parts[0], IndexedTurn):
        return F.array(
            _turn_struct(
                get_value(first_part.turn).try_cast("long"),
                get_value(first_part.role),
                get_value(first_part.text),
            )
        )

    def build_messages(part: FixedRoleTurn | MessageList) -> Column:
        if isinstance(part, MessageList):
            return get_messages(part)
        text = F.concat_ws(
            "\n\n", *(F.nullif(get_value(path), F.lit("")) for path in part.texts)
        )
        return F.when(
            (text != "") | F.lit(not part.optional),
            F.array(_message_struct(F.lit(part.role), text)),
        )

    messages = F.flatten(F.array_compact(F.array(*map(build_messages, layout.parts))))
    return F.transform(
        messages,
        lambda message, index: _turn_struct(
            index.cast("long"), message["role"], message["text"]
        ),
    )


def _message_struct(role: Column, text: Column) -> Column:
    role = role.cast("string")
    return F.struct(
        F.coalesce(_map_lookup(ROLE_ALIASES, role), role).alias("role"),
        text.cast("string").alias("text"),
    )


def _turn_struct(turn: Column, role: Column, text: Column) -> Column:
    role, text = (F.coalesce(column, F.lit("")) for column in (role, text))
    return F.struct(turn.alias("turn"), role.alias("role"), text.alias("text"))


def _map_lookup(mapping: Mapping[str, str], key: Column) -> Column:
    return F.try_element_at(
        F.create_map(*map(F.lit, chain.from_iterable(mapping.items()))), key
    )
