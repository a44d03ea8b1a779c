"""Detect faults in chat transcripts and enforce user/assistant alternation at minimum edit cost.

Spark sorts and classifies the turns. Each turn is encoded as one character for the solver in ``conversation_grammar``,
and the resulting edits are applied in Spark, so the texts are never sent to the solver.

A conversation that is too large for one row is split into parts. Their transfer matrices are multiplied in a tree
reduction, and the entry and exit states of the minimum-cost repair are propagated back down to each part. The parts
are then repaired independently.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    sha2,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from botsieve.functions.epoch import LONG_MAX
from botsieve.llm import conversation_grammar as grammar
from botsieve.llm.conversation_grammar import (
    DISCARD,
    DONE,
    END,
    START,
    EditCosts,
    Path,
    TransferMatrix,
)
from botsieve.llm.frames import materialize
from botsieve.llm.words import iter_text_slices
from botsieve.operators.joins import lookup_join
from botsieve.operators.running import (
    preceding_max,
    following_min,
    with_running_aggregates,
)

PART_BYTES = 4 << 20
BYTES_PER_TURN = 1 << 10
FAULT_TYPES = ("blank", "duplicate", "truncated")
COUNTS = ("gaps", *FAULT_TYPES, "illegal", "cost")

_MAX_LETTERS_PER_GRAMMAR = 1 << 17
# A turn's ``place`` stores its partition ID above this many bits, so the first tree level merges parts by partition.
_PARTITION_BITS = 33
_TREE_SHIFTS = (_PARTITION_BITS, 10, 21)

_MATRIX_ENTRY_TYPE = pa.struct(
    [
        ("entry", pa.int32()),
        ("exit", pa.int32()),
        ("cost", pa.int64()),
        ("rank", pa.int32()),
    ]
)
_MATRIX_DDL = "array<struct<entry: int, exit: int, cost: bigint, rank: int>>"
_STEP_TYPE = pa.struct([("place", pa.int32()), ("role", pa.string())])
_SOLUTION_TYPE = pa.struct(
    [("cost", pa.int64()), ("audit", pa.string()), ("steps", pa.list_(_STEP_TYPE))]
)


def _ordered_turns() -> Column:
    """Collect a group's turns into a sorted array, each with its first matching ``fault`` and its role ``initial``."""
    fault = (
        when(~col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(col("is_repeat"), "duplicate")
        .when(~col("text").rlike(r"[.!?][\x20\x09-\x0D]*+\z"), "truncated")
    )
    initial = expr("if(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), 'o')")
    turn = struct(
        "turn",
        "role",
        "text",
        "is_repeat",
        fault.alias("fault"),
        initial.alias("initial"),
    )
    return sort_array(collect_list(turn)).alias("turns")


def _encode_turns() -> Column:
    letter = "CASE WHEN t.fault IS NULL THEN t.initial WHEN t.fault = 'truncated' THEN upper(t.initial) END"
    letters = expr(f"array_join(transform(turns, t -> {letter}), '', '{DISCARD}')")
    return concat(letters, when(col("is_last"), END).otherwise(""))


def _solve_distinct_words(
    words: pa.Array, solve: Callable[[list[str]], list], result_type: pa.DataType
) -> pa.Array:
    """Solve each distinct encoded turn sequence once, in batches that bound the size of the grammar."""
    encoded = words.dictionary_encode()
    results = [
        pa.array(solve(batch.to_pylist()), result_type)
        for batch in iter_text_slices(encoded.dictionary, _MAX_LETTERS_PER_GRAMMAR)
    ]
    return pa.concat_arrays(results).take(encoded.indices)


def _serialize_matrix(matrix: TransferMatrix) -> list[tuple]:
    return [(*states, path.cost, path.rank) for states, path in matrix.items()]


def _multiply_matrices(matrices: list[list[dict]]) -> TransferMatrix:
    """Multiply serialized matrices. Each resulting path's rope records the exit state of every input matrix."""
    deserialized = (
        {
            (row["entry"], row["exit"]): Path(
                row["cost"], row["rank"], str(row["exit"])
            )
            for row in matrix
        }
        for matrix in matrices
    )
    return reduce(grammar.multiply, deserialized)


def _find_min_cost_paths(nodes: DataFrame, shifts: Sequence[int]) -> DataFrame:
    """Return ``conversation, part, entry, exit`` for nodes with a ``matrix``: their states on the minimum-cost path."""
    if not shifts:
        return nodes.select(
            "conversation", "part", lit(START).alias("entry"), lit(DONE).alias("exit")
        )

    @arrow_udf(_MATRIX_DDL)
    def multiply_children(child_matrices: pa.Array) -> pa.Array:
        return pa.array(
            [
                _serialize_matrix(_multiply_matrices(matrices.as_py()))
                for matrices in child_matrices
            ],
            pa.list_(_MATRIX_ENTRY_TYPE),
        )

    @arrow_udf("array<int>")
    def find_boundary_states(
        child_matrices: pa.Array, entries: pa.Array, exits: pa.Array
    ) -> pa.Array:
        state_pairs = zip(entries.to_pylist(), exits.to_pylist())
        paths = [
            (states[0], _multiply_matrices(matrices.as_py())[states].rope)
            for matrices, states in zip(child_matrices, state_pairs)
        ]
        return pa.array(
            [[entry, *map(int, grammar.flatten_rope(rope))] for entry, rope in paths],
            pa.list_(pa.int32()),
        )

    children = sort_array(collect_list(struct("part", "matrix"))).alias("children")
    parents = materialize(
        nodes.groupBy("conversation", shiftright("part", shifts[0]).alias("part")).agg(
            children
        )
    )
    parent_states = _find_min_cost_paths(
        parents.withColumn("matrix", multiply_children("children.matrix")), shifts[1:]
    )
    return (
        parents.join(parent_states, ["conversation", "part"])
        .withColumn("states", find_boundary_states("children.matrix", "entry", "exit"))
        .selectExpr(
            "conversation",
            "inline(transform(children, (child, n) -> struct(child.part, states[n] AS entry, states[n + 1] AS exit)))",
        )
    )


def _group_whole_conversations(rows: DataFrame) -> DataFrame:
    """Aggregate each conversation into one part. Duplicate detection and the aggregation share one shuffle."""
    is_repeat = (
        row_number().over(
            Window.partitionBy("conversation", "role", "text").orderBy("turn")
        )
        > 1
    )
    grouped = (
        rows.repartition("conversation")
        .withColumn("is_repeat", is_repeat)
        .groupBy("conversation")
    )
    return grouped.agg(_ordered_turns()).selectExpr(
        "*",
        "0L AS part",
        "true AS is_whole",
        "true AS is_last",
        f"{START} AS entry",
        f"{DONE} AS exit",
    )


def _split_large_conversations(
    rows: DataFrame, costs: EditCosts, part_bytes: int
) -> DataFrame:
    """Split large conversations into parts, each with its entry and exit states and the previous part's last turn."""
    # The source partition ID breaks ties between duplicate rows, which are otherwise indistinguishable.
    ordered = rows.withColumn("source", spark_partition_id()).orderBy(
        *rows.columns, "source"
    )
    indexed = materialize(
        ordered.select(*rows.columns, monotonically_increasing_id().alias("place"))
    )
    first_occurrences = indexed.groupBy("conversation", "role", sha2("text", 256)).agg(
        F.min("place").alias("place")
    )
    stride = expr(f"place div {max(part_bytes // BYTES_PER_TURN, 1)}")
    parts = materialize(
        indexed.join(
            first_occurrences.selectExpr("place", "true AS is_first"), "place", "left"
        )
        .withColumns({"is_repeat": col("is_first").isNull(), "stride": stride})
        .withColumn(
            "filled", F.sum("size").over(Window.partitionBy("stride").orderBy("place"))
        )
        .groupBy("stride", "conversation", expr(f"filled div {part_bytes}"))
        .agg(F.min("place").alias("part"), _ordered_turns())
        .select("conversation", "part", "turns")
    )
    last_turn = expr(
        "struct(part, element_at(turns, -1).turn AS turn, element_at(turns, -1).initial AS initial)"
    )
    part_metadata = parts.withColumn(
        "turns", expr("transform(turns, t -> struct(t.turn, t.fault, t.initial))")
    )
    neighbour_aggs = {
        "previous": preceding_max(last_turn),
        "next": following_min("part"),
    }
    with_neighbours = with_running_aggregates(
        part_metadata, ["conversation"], "part", 1 << _PARTITION_BITS, **neighbour_aggs
    )

    @arrow_udf(_MATRIX_DDL)
    def compute_matrices(words: pa.Array) -> pa.Array:
        return _solve_distinct_words(
            words,
            lambda batch: list(
                map(_serialize_matrix, grammar.compute_transfer_matrices(batch, costs))
            ),
            pa.list_(_MATRIX_ENTRY_TYPE),
        )

    with_last_flag = with_neighbours.withColumn("is_last", col("next").isNull())
    leaves = materialize(
        with_last_flag.select(
            "conversation",
            "part",
            "previous",
            "is_last",
            compute_matrices(_encode_turns()).alias("matrix"),
        )
    )
    part_states = leaves.drop("matrix").join(
        _find_min_cost_paths(leaves, _TREE_SHIFTS), ["conversation", "part"]
    )
    return parts.join(part_states, ["conversation", "part"]).withColumn(
        "is_whole", lit(False)
    )


def _repair_parts(parts: DataFrame, costs: EditCosts) -> DataFrame:
    def solve_batch(problems: list[str]) -> list[tuple]:
        solutions = []
        for problem, matrix in zip(
            problems,
            grammar.compute_transfer_matrices(
                [problem[2:] for problem in problems], costs
            ),
        ):
            path = matrix[int(problem[0]), int(problem[1])]
            audit = grammar.flatten_rope(path.rope)
            solutions.append(
                (
                    path.cost,
                    audit,
                    grammar.apply_edits(problem[2:], audit, int(problem[0])),
                )
            )
        return solutions

    @arrow_udf(
        "cost BIGINT, audit STRING, steps ARRAY<STRUCT<place: INT, role: STRING>>"
    )
    def compute_solutions(problems: pa.Array) -> pa.Array:
        return _solve_distinct_words(problems, solve_batch, _SOLUTION_TYPE)

    solved = parts.withColumns(
        {
            "solution": compute_solutions(
                concat_ws("", "entry", "exit", _encode_turns())
            ),
            "numbers": expr(
                "array_distinct(array_compact(array_append(turns.turn, previous.turn)))"
            ),
            "initials": expr("concat_ws('', previous.initial, turns.initial)"),
        }
    )
    gaps = "CAST(array_max(numbers) AS DECIMAL(20)) - array_min(numbers) + 1 - size(numbers)"
    source_turn = "get(turns, step.place)"
    message = f"{source_turn}.turn AS turn, coalesce(step.role, {source_turn}.role) AS role, coalesce({source_turn}.text, '') AS text"
    return solved.selectExpr(
        "conversation.conv_id",
        "part",
        "is_whole",
        f"bigint(least(coalesce({gaps}, 0), {LONG_MAX})) AS gaps",
        *(
            f"bigint(size(filter(turns.fault, fault -> fault = '{name}'))) AS {name}"
            for name in FAULT_TYPES
        ),
        "bigint(length(initials) - 1 - regexp_count(initials, '[sa](?=u)|u(?=a)')) AS illegal",
        "solution.cost",
        "solution.audit",
        f"transform(solution.steps, step -> struct({message})) AS messages",
    )


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), part_bytes: int = PART_BYTES
) -> DataFrame:
    """Repair the conversations in ``conv_id, turn, role, text`` so that their role initials match ``(s?(ua)+)?``.

    Each turn is assigned the first fault that applies: ``blank`` if it contains only ASCII whitespace, ``duplicate``
    if an earlier turn has the same role and text, and ``truncated`` if it does not end in ``.``, ``!`` or ``?``. Blank
    and duplicate turns are deleted.

    Returns ``conv_id``, a count per fault type, counts of ``gaps`` in the turn numbers and of ``illegal`` role
    transitions, the minimum ``cost``, its ``audit`` string and the repaired ``messages`` as ``turn, role, text``. The
    audit has one letter per edit (Keep, Rerole, Delete, Insert); cost ties are broken by the audit's ASCII order. A
    conversation is returned as one row with ``is_whole`` set unless it exceeds ``part_bytes``, counting an overhead of
    ``BYTES_PER_TURN`` per turn. It then spans several rows: sum their counts, and concatenate their audits and messages
    in ``part`` order.

    A null role or text is treated as a single space, an empty role is treated as unknown, and texts are never
    truncated. Null turn numbers sort first, and ties are broken by role and then text. Identical rows are duplicates
    of their first occurrence. Null IDs form one conversation. Other columns are ignored, and empty input gives empty
    output.
    """
    rows = turns.select(
        struct("conv_id").alias("conversation"),
        col("turn").cast("long"),
        *(coalesce(name, lit(" ")).alias(name) for name in ("role", "text")),
    ).withColumn(
        "size",
        octet_length("role").cast("long") + octet_length("text") + BYTES_PER_TURN,
    )
    sizes = rows.groupBy("conversation").agg(
        count("*").alias("weight"), F.sum("size").alias("total")
    )
    oversized = materialize(sizes.filter(col("total") > part_bytes))
    null_previous = lit(None).cast(
        "struct<part: bigint, turn: bigint, initial: string>"
    )
    if oversized.isEmpty():
        return _repair_parts(
            _group_whole_conversations(rows).withColumn("previous", null_previous),
            costs,
        )
    with_totals = lookup_join(rows, oversized, ["conversation"], "left")
    whole_conversations = _group_whole_conversations(
        with_totals.filter("total IS NULL")
    ).withColumn("previous", null_previous)
    split_conversations = _split_large_conversations(
        with_totals.filter("total IS NOT NULL").select(*rows.columns), costs, part_bytes
    )
    return _repair_parts(whole_conversations.unionByName(split_conversations), costs)


def _merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate the consecutive parts of each conversation, processing the text of one part at a time."""
    parts = (
        batch.slice(row_index, 1)
        for batch in batches
        for row_index in range(batch.num_rows)
    )
    for _, conversation_parts in groupby(
        parts, lambda part: part["conv_id"][0].as_py()
    ):
        totals, audits, digest, separator = (
            dict.fromkeys(COUNTS, 0),
            [],
            hashlib.sha256(),
            "",
        )
        for part in conversation_parts:
            [row] = part.to_pylist()
            totals = {
                name: min(total + row[name], LONG_MAX) for name, total in totals.items()
            }
            audits.append(row["audit"])
            if row["transcript"]:
                digest.update(f"{separator}{row['transcript']}".encode())
                separator = "\n"
        summary = {
            **totals,
            "audit": "".join(audits),
            "repaired_sha256": digest.hexdigest(),
        }
        yield pa.record_batch(
            {
                "conv_id": part["conv_id"],
                **{name: [value] for name, value in summary.items()},
            }
        )


def summarise_repairs(repairs: DataFrame) -> DataFrame:
    """Aggregate ``repair_conversations`` output to one row per conversation: counts, audit and ``repaired_sha256``.

    The checksum covers the messages formatted as ``role:text`` lines. It must be computed sequentially, so all parts
    of a large conversation are streamed through one task.
    """
    transcript = expr(
        r"array_join(transform(messages, message -> concat(message.role, ':', message.text)), '\n')"
    )
    summary_columns = ["conv_id", *COUNTS, "audit"]
    whole_summaries = repairs.filter("is_whole").select(
        *summary_columns, sha2(transcript, 256).alias("repaired_sha256")
    )
    parts = repairs.filter("NOT is_whole").select(
        *summary_columns, "part", transcript.alias("transcript")
    )
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return whole_summaries.unionByName(
        sorted_parts.mapInArrow(_merge_parts, whole_summaries.schema)
    )
