"""Format conversations for training and mark the assistant's texts for the loss."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.frames import map_rows
from cartwheel.llm.templates import compile_template, unescape, unescape_line

TEMPLATE = (
    "{% for turn in turns %}<|im_start|>{{ turn.role | escape_line }}\n"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}<|im_end|>\n{% endfor %}"
)
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def format_conversations(conversations: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """One row per conversation: conv_id, formatted, and loss_spans (start, end) in code points of formatted.

    Turns are ordered by turn, then role and text; repeated rows stay. A null role or text counts as
    empty, and rows with a null conv_id form one conversation. Rows with a null turn come first. Other input columns are ignored. A
    conversation is one text in the end, so its turns meet in one task.
    """
    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        write = compile_template(template)
        for batch in batches:
            done = [write(turns=[{"role": t["role"], "text": t["text"]} for t in turns]) for turns in batch["turns"]]
            yield pd.DataFrame({
                "conv_id": batch["conv_id"], "formatted": [text for text, _ in done],
                "loss_spans": [[{"start": start, "end": end} for start, end in spans] for _, spans in done]})

    turn = F.struct("turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return map_rows(turns, render, "conv_id string, formatted string, loss_spans array<struct<start:long,end:long>>", "conv_id")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs that a text of the default template was made from."""
    return [(unescape_line(role), unescape(text)) for role, text in TURN.findall(formatted)]


def formatted_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations and report, read back from the formatted texts, their turns and the texts under the loss."""
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for conv_id, text, spans in zip(batch["conv_id"], batch["formatted"], batch["loss_spans"], strict=True):
                turns = read_turns(text)
                told = "".join(f"{role}\n{said}\n" for role, said in turns)
                loss = "".join(unescape(text[span["start"]:span["end"]]) for span in spans)
                rows.append((conv_id, len(turns), hashlib.sha256(told.encode()).hexdigest(),
                             len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(text)))
            yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return map_rows(format_conversations(conversations), digest, "conv_id string, n_turns long, turns_sha256 string, "
                    "loss_chars long, loss_sha256 string, formatted_chars long", "conv_id")
