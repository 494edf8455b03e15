"""Normalize prompts, instructions and message lists in various layouts into canonical turns.

A record's fingerprint is a hash of its populated nested field paths, such as `messages[].role`.
Each distinct fingerprint maps to one declarative `ChatLayout`, which defines how to extract the
turns. This allows files with different layouts to be read as one table with a merged schema. Only
native Spark expressions are used; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import getitem

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from scripflow.errors import InputError
from scripflow.session import broadcast_if_small

OPTIONAL_SUFFIX = "?"
PARAGRAPH_BREAK = "\n\n"


@dataclass(frozen=True)
class TurnSpec:
    """Field mapping for a turn. `text` lists space-separated paths to concatenate as paragraphs.

    The role is either the constant `role` or read from the path `role_at`. If `each` names an
    array, each element produces one turn and paths are relative to that element. A path ending in
    '?' is optional. A turn with only optional text paths is dropped if its text is empty.
    """

    text: str
    role: str = ""
    role_at: str = ""
    each: str = ""

    @property
    def paths(self) -> list[str]:
        """The field paths this spec reads, relative to the record root."""
        relative_paths = f"{self.role_at} {self.text}".split()
        return (
            [f"{self.each}[].{path}" for path in relative_paths]
            if self.each
            else relative_paths
        )


@dataclass(frozen=True)
class ChatLayout:
    """A record layout: its `turns`, and `roles` that map source role names to canonical ones.

    If `turn_at` is set, each record is a single turn and that path holds its turn number. Such
    records may contain nulls, because dropping one would leave a gap in the conversation.
    """

    name: str
    turns: tuple[TurnSpec, ...]
    roles: tuple[tuple[str, str], ...] = ()
    turn_at: str = ""

    def paths(self, optional: bool) -> list[str]:
        """Return the required field paths, plus the optional ones if `optional` is true."""
        all_paths = [
            *self.turn_at.split(),
            *(path for spec in self.turns for path in spec.paths),
        ]
        return [
            p.removesuffix(OPTIONAL_SUFFIX)
            for p in all_paths
            if optional or not p.endswith(OPTIONAL_SUFFIX)
        ]


def _single_exchange_layout(
    name: str, user_paths: str, assistant_paths: str
) -> ChatLayout:
    return ChatLayout(
        name,
        (
            SYSTEM_TURN,
            TurnSpec(user_paths, "user"),
            TurnSpec(assistant_paths, "assistant"),
        ),
    )


SYSTEM_TURN = TurnSpec("system?", "system")
LAYOUTS = (
    ChatLayout("turn_rows", (TurnSpec("text", role_at="role"),), turn_at="turn"),
    ChatLayout(
        "messages", (SYSTEM_TURN, TurnSpec("content", role_at="role", each="messages"))
    ),
    ChatLayout(
        "message_parts",
        (SYSTEM_TURN, TurnSpec("content[].text", role_at="role", each="messages")),
    ),
    ChatLayout(
        "speakers",
        (SYSTEM_TURN, TurnSpec("value", role_at="from", each="conversations")),
        roles=(("human", "user"), ("gpt", "assistant"), ("bot", "assistant")),
    ),
    ChatLayout(
        "request_log",
        (
            TurnSpec("content", role_at="role", each="request.messages"),
            TurnSpec("reply.message.content", "assistant"),
        ),
    ),
    _single_exchange_layout("instruction_output", "instruction input?", "output"),
    _single_exchange_layout("instruction_response", "instruction context?", "response"),
    _single_exchange_layout("prompt_completion", "prompt", "completion"),
    _single_exchange_layout("prompt_response", "prompt", "response"),
    _single_exchange_layout("question_answer", "context? question", "answer"),
)


def profile_layouts(
    records_df: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Return each `fingerprint` with its `paths`, `records` count and `layout` (null if unmatched).

    If several layouts match, the one that reads the most populated paths is chosen, with ties going
    to the first listed. Only paths used by a layout are fingerprinted, so other columns are ignored
    and fingerprint cardinality is bounded by the layouts. Raises `InputError` if no layout is
    compatible with the schema.
    """
    candidates = _compatible_layouts(records_df, layouts)

    def score_layout(index: int, layout: ChatLayout) -> Column:
        num_populated = F.size(
            F.array_intersect("paths", F.lit(layout.paths(optional=True)))
        )
        has_required = (
            F.size(F.array_except(F.lit(layout.paths(optional=False)), "paths")) == 0
        )
        is_eligible = (
            (num_populated > 0) | F.lit(len(candidates) == 1)
            if layout.turn_at
            else has_required
        )
        return F.when(
            is_eligible,
            F.struct(has_required, num_populated, F.lit(-index), F.lit(layout.name)),
        )

    best_match = F.array_max(
        F.array(*(score_layout(*indexed) for indexed in enumerate(candidates)))
    )
    return (
        _with_fingerprints(records_df, candidates)
        .groupBy("fingerprint", "paths")
        .agg(F.count("*").alias("records"))
        .withColumn("layout", best_match["col4"])
    )


def normalise_turns(
    records_df: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Explode records into one row per turn: `conv_id`, `turn`, `role`, `text` and `layout`.

    A null role or text becomes an empty string. Duplicate records produce duplicate turns, and null
    IDs are passed through. Records that match no layout are dropped; use `find_unmapped_records`
    to retrieve them.
    """
    candidates = _compatible_layouts(records_df, layouts)
    schema_paths = set(_leaf_paths(records_df.schema))
    record = F.col("record")
    layout_name = F.col("layout")
    turns = (
        F.when(layout_name == c.name, _extract_turns(record, c, schema_paths))
        for c in candidates
    )
    turn_number = F.col("pos").cast("long")
    for layout in candidates:
        if layout.turn_at:
            explicit_number = _get_nested_field(record, layout.turn_at).try_cast("long")
            turn_number = F.when(layout_name == layout.name, explicit_number).otherwise(
                turn_number
            )
    return (
        _with_layouts(records_df, candidates)
        .select("record", "layout", F.posexplode(F.coalesce(*turns)))
        .select(
            "record.conv_id",
            turn_number.alias("turn"),
            "col.role",
            "col.text",
            "layout",
        )
    )


def find_unmapped_records(
    records_df: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Return the records that match no layout, preserving all columns."""
    mapped_df = _with_layouts(records_df, _compatible_layouts(records_df, layouts))
    return mapped_df.filter("layout IS NULL").select("record.*")


def _compatible_layouts(
    records_df: DataFrame, layouts: Sequence[ChatLayout]
) -> list[ChatLayout]:
    schema_paths = set(_leaf_paths(records_df.schema))
    if compatible := [
        layout
        for layout in layouts
        if schema_paths >= set(layout.paths(optional=False))
    ]:
        return compatible
    raise InputError(
        f"No chat layout suits the fields {', '.join(sorted(schema_paths))}."
    )


def _leaf_paths(data_type: DataType, path: str = "") -> Iterator[str]:
    if isinstance(data_type, StructType):
        for field in data_type:
            if "." not in field.name:
                yield from _leaf_paths(
                    field.dataType, f"{path}.{field.name}".lstrip(".")
                )
    elif isinstance(data_type, ArrayType):
        yield from _leaf_paths(data_type.elementType, f"{path}[]")
    elif not isinstance(data_type, MapType):
        yield path


def _with_fingerprints(
    records_df: DataFrame, layouts: Sequence[ChatLayout]
) -> DataFrame:
    layout_paths = {path for layout in layouts for path in layout.paths(optional=True)}
    available_paths = sorted(layout_paths.intersection(_leaf_paths(records_df.schema)))
    populated_paths = (
        F.when(_is_populated(F.col("record"), path), path) for path in available_paths
    )
    return (
        records_df.select(F.struct("*").alias("record"))
        .withColumn("paths", F.array_compact(F.array(*populated_paths)))
        .withColumn("fingerprint", F.xxhash64("paths"))
    )


def _with_layouts(records_df: DataFrame, layouts: Sequence[ChatLayout]) -> DataFrame:
    lookup_df = broadcast_if_small(
        profile_layouts(records_df, layouts).select("fingerprint", "layout")
    )
    return _with_fingerprints(records_df, layouts).join(lookup_df, "fingerprint")


def _extract_turns(
    record: Column, layout: ChatLayout, schema_paths: set[str]
) -> Column:
    """Extract an array of (role, text) structs from a record using the given layout."""

    def apply_spec(spec: TurnSpec) -> Column:
        prefix = f"{spec.each}[]." if spec.each else ""
        paths = (path.removesuffix(OPTIONAL_SUFFIX) for path in spec.text.split())
        paths = [path for path in paths if prefix + path in schema_paths]

        def build_turn(source: Column) -> Column:
            role = (
                _concat_paragraphs(source, [spec.role_at])
                if spec.role_at
                else F.lit(spec.role)
            )
            mapped_roles = (
                F.when(role == alias, canonical) for alias, canonical in layout.roles
            )
            text = _concat_paragraphs(source, paths)
            return F.struct(
                F.coalesce(*mapped_roles, role).alias("role"), text.alias("text")
            )

        turns = (
            F.transform(_get_nested_field(record, spec.each), build_turn)
            if spec.each
            else F.array(build_turn(record))
        )
        is_optional = all(path.endswith(OPTIONAL_SUFFIX) for path in spec.text.split())
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if is_optional else turns
        )

    return F.concat(*(F.coalesce(apply_spec(spec), F.array()) for spec in layout.turns))


def _concat_paragraphs(source: Column, paths: Sequence[str]) -> Column:
    texts = (_extract_text(source, path) for path in paths)
    return F.concat_ws(PARAGRAPH_BREAK, *(F.when(text != "", text) for text in texts))


def _extract_text(source: Column, path: str) -> Column:
    head, is_array, rest = path.partition("[]")
    if not is_array:
        return _get_nested_field(source, head).cast("string")
    texts = F.transform(
        _get_nested_field(source, head), lambda element: _extract_text(element, rest)
    )
    return F.array_join(texts, PARAGRAPH_BREAK)


def _is_populated(source: Column, path: str) -> Column:
    head, is_array, rest = path.partition("[]")
    if not is_array:
        return _get_nested_field(source, head).isNotNull()
    return F.exists(
        _get_nested_field(source, head), lambda element: _is_populated(element, rest)
    )


def _get_nested_field(source: Column, path: str) -> Column:
    return reduce(getitem, filter(None, path.split(".")), source)
