"""Chat transcripts as training examples whose loss covers exactly what the assistant says."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tiffin.llm.tokens import default_tokenizer, shared_definition

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

# Control strings of this and other common templates: <|name|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
_CONTROL_REST = r"(?=/?s>|/?INST\]|</?SYS>>|\|)"
_TURN = re.compile(re.escape(START) + "(.*?)" + re.escape(SEPARATOR) + "(.*?)" + re.escape(END), re.DOTALL)

EXAMPLE = "text string, input_ids array<int>, loss_mask array<boolean>"


def escape(text: str) -> str:
    """Put a backslash after the first character of every control string, and one more where some stand already."""
    return re.sub(r"([<\[])(\\*)" + _CONTROL_REST, r"\1\\\2", text)


def unescape(text: str) -> str:
    """The inverse of ``escape``."""
    return re.sub(r"([<\[])\\(\\*)" + _CONTROL_REST, r"\1\2", text)


# Conversations encoded at a time; an encoding takes some hundred bytes per token.
AT_ONCE = 200


def _portions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), AT_ONCE):
            yield batch.iloc[start : start + AT_ONCE].reset_index(drop=True)


def chat_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer with the three turn marks as tokens of their own, so that no token spans a mark and a text."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.add_special_tokens([START, SEPARATOR, END])
    return tokenizer


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation as one string, and where in it each assistant text stands."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = START + escape(role) + SEPARATOR, escape(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += head, body, END
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def loss_mask(offsets: list[tuple[int, int]], spans: list[tuple[int, int]]) -> np.ndarray:
    """True for the tokens that overlap a span; both lists are in order, so binary search finds each span's tokens."""
    starts, ends = np.array(offsets, np.int64).reshape(-1, 2).T
    mask = np.zeros(len(starts), bool)
    for start, end in spans:
        if start < end:
            mask[np.searchsorted(ends, start, "right") : np.searchsorted(starts, end, "left")] = True
    return mask


def format_conversations(conversations: DataFrame, tokenizer_file: str) -> DataFrame:
    """One example per conv_id: the rendered text, its token ids, and which of them count for the loss.

    Turns are ordered by turn, then role and text; null turns come first, and repeated rows are kept as turns. Null
    roles and texts are empty. Other columns are ignored. A conversation is one training example, so its turns meet in
    one task. No rows give an empty table.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    definition = shared_definition(conversations.sparkSession, tokenizer_file)

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = chat_tokenizer(definition.value)
        for batch in _portions(batches):
            rendered = [render([(t["role"], t["text"]) for t in turns]) for turns in batch["turns"]]
            encoded = tokenizer.encode_batch([text for text, _ in rendered], add_special_tokens=False)
            yield pd.DataFrame({
                "conv_id": batch["conv_id"],
                "text": [text for text, _ in rendered],
                "input_ids": [e.ids for e in encoded],
                "loss_mask": [loss_mask(e.offsets, spans) for e, (_, spans) in zip(encoded, rendered)],
            })

    key = conversations.schema["conv_id"].dataType.simpleString()
    return whole.mapInPandas(examples, f"conv_id {key}, {EXAMPLE}")


def read_turns(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a rendered conversation."""
    return [(unescape(role), unescape(body)) for role, body in _TURN.findall(text)]


def read_loss_text(tokenizer: Tokenizer, ids: np.ndarray, mask: np.ndarray) -> str:
    """What the tokens under the loss mask say, run after run."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], np.asarray(mask, np.int8), [0]])))
    return "".join(unescape(tokenizer.decode(list(ids[a:b]), skip_special_tokens=False)) for a, b in edges.reshape(-1, 2))


def example_digests(examples: DataFrame, tokenizer_file: str) -> DataFrame:
    """Per conversation, checksums of the turns and of the loss text as read back from the example."""
    definition = shared_definition(examples.sparkSession, tokenizer_file)

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = chat_tokenizer(definition.value)
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in _portions(batches):
            turns = [read_turns(text) for text in batch["text"]]
            losses = [read_loss_text(tokenizer, ids, mask) for ids, mask in zip(batch["input_ids"], batch["loss_mask"])]
            yield pd.DataFrame({
                "conv_id": batch["conv_id"],
                "n_turns": [len(t) for t in turns],
                "turns_sha256": [sha("".join(f"{role}\n{text}\n" for role, text in t)) for t in turns],
                "loss_chars": [len(text) for text in losses],
                "loss_sha256": [sha(text) for text in losses],
                "formatted_chars": [len(text) for text in batch["text"]],
            })

    key = examples.schema["conv_id"].dataType.simpleString()
    return examples.mapInPandas(digests, f"conv_id {key}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def conversation_digests(conversations: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Format all conversations and check the examples by reading them back."""
    tokenizer_file = tokenizer_file or default_tokenizer()
    return example_digests(format_conversations(conversations, tokenizer_file), tokenizer_file)
