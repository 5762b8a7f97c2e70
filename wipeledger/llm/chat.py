"""Format conversations for fine-tuning so that message content cannot inject a turn or shift the loss mask."""

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wipeledger.llm.batches import map_rows
from wipeledger.llm.chat_template import ChatTemplate
from wipeledger.llm.columns import MAX_ID, whole_text

TURNS_PER_PART = 512

_FORMATTED_SCHEMA = (
    "conv_id bigint, part struct<block: bigint, number: int>, n_turns bigint, text string, "
    "loss_spans array<struct<start: bigint, end: bigint>>"
)
_DIGESTS_SCHEMA = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render `turns` (conv_id, turn, role, text) as rows of conv_id, part, n_turns, text and loss_spans.

    Each rendered text is verified by a round-trip parse. `loss_spans` are the code point ranges of the messages from
    `loss_roles`. A conversation produces one row unless its turn numbers or row count exceed `turns_per_part`, in
    which case it is split into rows ordered by `part`, so that very long conversations are distributed across tasks.

    Null roles and texts are treated as empty, null turn numbers sort last, and null IDs form one conversation.
    Ties are broken by role and text, and duplicate rows become duplicate turns. Other columns are ignored.
    """

    def render_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for (conv_id, block), block_rows in groupby(
            rows, itemgetter("conv_id", "block")
        ):
            for part_no, part_turns in enumerate(
                batched(map(itemgetter("role", "text"), block_rows), turns_per_part)
            ):
                text, parsed = template.render(part_turns)
                spans = [
                    (turn.start, turn.end) for turn in parsed if turn.role in loss_roles
                ]
                yield dict(
                    conv_id=conv_id,
                    part=(block, part_no),
                    n_turns=len(parsed),
                    text=text,
                    loss_spans=spans,
                )

    block = F.coalesce(F.floor(F.col("turn") / turns_per_part), F.lit(MAX_ID)).alias(
        "block"
    )
    rows = turns.select(
        "conv_id",
        block,
        "turn",
        whole_text("role").alias("role"),
        whole_text("text").alias("text"),
    )
    return map_rows(
        rows.repartition("conv_id", "block").sortWithinPartitions(*rows.columns),
        render_partition,
        _FORMATTED_SCHEMA,
    )


def compute_round_trip_digests(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of `format_conversations` and return per-conversation digests to compare with the source.

    `turns_sha256` hashes the role and text of each parsed turn, each followed by a newline. `loss_chars` and
    `loss_sha256` are the length and hash of the unescaped text in the loss spans. Hashing is sequential, so one task
    reads all parts of a conversation, but it holds only one at a time.
    """

    def hash_conversation(conv_id: int | None, parts: Iterable[dict]) -> dict:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        row = {"conv_id": conv_id, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
        for text, spans in map(itemgetter("text", "loss_spans"), parts):
            turns = template.parse(text)
            loss_text = "".join(
                template.unescape(text[span["start"] : span["end"]]) for span in spans
            )
            turns_hash.update(
                "".join(f"{turn.role}\n{turn.text}\n" for turn in turns).encode()
            )
            loss_hash.update(loss_text.encode())
            row["n_turns"] += len(turns)
            row["loss_chars"] += len(loss_text)
            row["formatted_chars"] += len(text)
        return row | {
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }

    parts = formatted.select("conv_id", "part", "text", "loss_spans")
    ordered = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return map_rows(
        ordered,
        lambda rows: (
            hash_conversation(*group) for group in groupby(rows, itemgetter("conv_id"))
        ),
        _DIGESTS_SCHEMA,
    )
