"""Chat transcripts as token ids with a loss mask, and back.

Each turn's role and text are encoded on their own, and reserved ids beyond
the vocabulary mark where the turn, its text and its end lie. So a text can
never form a mark. Where the result is written out as a string, control
strings that occur in a text are escaped with a backslash, reversibly.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType

from marketlens.llm.arrow_columns import add_columns, int_lists, list_parts, slices
from marketlens.llm.shipping import ship_package
from marketlens.llm.words import TokenizerFile, byte_alphabet

MARKS = ("<|turn|>", "<|text|>", "<|end|>")
# Marks of this template and of other common ones; texts must not contain them.
CONTROL = (*MARKS, "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]",
           "<<SYS>>", "<</SYS>>")
TRAINED_ROLE = "assistant"

_RESTS = "|".join(re.escape(c[1:]) for c in sorted(CONTROL, key=len, reverse=True))
_ESCAPE, _UNESCAPE = re.compile(rf"([<\[])(?=\\*(?:{_RESTS}))"), re.compile(rf"([<\[])\\(?=\\*(?:{_RESTS}))")


def escape(text: str) -> str:
    r"""Break control strings up: ``</s>`` becomes ``<\/s>``; one more backslash
    is added where some stand already, so that ``unescape`` finds the original."""
    return _ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1", text)


def default_tokenizer() -> str:
    """The reversible byte-level tokenizer in the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class ChatCodec:
    """Encodes turns and reads them back; the marks take the three ids after
    the tokenizer's own."""

    def __init__(self, text: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(text)
        self.tokenizer.encode_special_tokens = True
        self.first_mark = self.tokenizer.get_vocab_size(with_added_tokens=True)
        byte_of = {c: b for b, c in byte_alphabet().items()}
        self.bytes = [bytes(byte_of.get(c, 0) for c in self.tokenizer.id_to_token(i) or "")
                      for i in range(self.first_mark)]

    def turns(self, roles: list[str], texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of each turn, and the change of the loss mask at each of them."""
        coded = self.tokenizer.encode_batch([*map(escape, roles), *map(escape, texts)], add_special_tokens=False)
        ids, steps, turn = [], [], self.first_mark
        for role, head, body in zip(roles, coded[:len(roles)], coded[len(roles):]):
            ids.append(np.array([turn, *head.ids, turn + 1, *body.ids, turn + 2], np.int32))
            step = np.zeros(len(ids[-1]), np.int8)
            if role == TRAINED_ROLE and body.ids:
                step[len(head.ids) + 2], step[-1] = 1, -1
            steps.append(step)
        return ids, steps

    def string(self, ids: list[int]) -> str:
        """The text of ids without marks between them."""
        return b"".join([self.bytes[i] for i in ids]).decode()


@functools.lru_cache(maxsize=2)
def codec(text: str) -> ChatCodec:
    return ChatCodec(text)


def format_chats(df: DataFrame, tokenizer: str | None = None, key: str = "conv_id", turn: str = "turn",
                 role: str = "role", text: str = "text") -> DataFrame:
    """(key, part, token_ids, loss_mask): the turns of each conversation in order.

    The mask is true on the text tokens of assistant turns, the running sum of
    +1 where such a text starts and -1 where it ends. A null role or text is
    an empty one. Turns with equal numbers are ordered by role and text, null
    first; rows with a null key form one conversation. Long conversations
    continue in further rows (``part`` 1, 2, ...), cut between turns, so that a
    conversation of any length is never held at once. Other columns are left out.
    """
    file = df.sparkSession.sparkContext.broadcast(TokenizerFile.read(tokenizer or default_tokenizer()))
    ship_package(df.sparkSession)
    rows = df.select(F.col(key).alias("key"), F.col(turn).alias("turn"), F.col(role).alias("role"),
                     F.col(text).alias("text"))
    rows = rows.repartition("key").sortWithinPartitions("key", "turn", "role", "text").drop("turn")
    schema = StructType([StructField(key, df.schema[key].dataType), StructField("part", IntegerType()),
                         StructField("token_ids", ArrayType(IntegerType())),
                         StructField("loss_mask", ArrayType(BooleanType()))])
    limit = 1 << 18

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chat, kind = codec(file.value.text), None
        current, part, held, waiting, done = None, 0, 0, [], []

        def close() -> None:
            if waiting:
                done.append((current, part, np.concatenate([x for x, _ in waiting]),
                             np.concatenate([x for _, x in waiting])))
                waiting.clear()

        def rows_done() -> pa.RecordBatch:
            keys, parts, ids, steps = zip(*done)
            done.clear()
            at = np.concatenate([[0], np.cumsum([len(x) for x in ids])])
            mask = np.cumsum(np.concatenate(steps), dtype=np.int32) > 0
            return pa.RecordBatch.from_arrays(
                [pa.array(keys, kind), pa.array(parts, pa.int32()), int_lists(np.concatenate(ids), at),
                 pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(mask))], names=schema.names)

        for batch in batches:
            kind = batch.schema.field(0).type
            for rows in slices(batch, "text"):
                columns = [rows.column(i).to_pylist() for i in range(3)]
                ids, steps = chat.turns(*[[x or "" for x in c] for c in columns[1:]])
                for own, coded, step in zip(columns[0], ids, steps):
                    if waiting and (own != current or held > limit):
                        close()
                        part, held = (part + 1 if own == current else 0), 0
                    elif own != current:
                        part, held = 0, 0
                    current = own
                    waiting.append((coded, step))
                    held += len(coded)
                if done:
                    yield rows_done()
        close()
        if done:
            yield rows_done()

    return rows.mapInArrow(run, schema)


def read_chats(df: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add ``turns`` to formatted rows: each turn's role and text, the text
    under the loss mask (both unescaped), and the length of the written form."""
    file = df.sparkSession.sparkContext.broadcast(TokenizerFile.read(tokenizer or default_tokenizer()))
    turn = pa.struct([("role", pa.string()), ("text", pa.string()), ("trained", pa.string()),
                      ("written_chars", pa.int64())])

    def open_task():
        chat = codec(file.value.text)

        def turns(ids: np.ndarray, mask: np.ndarray) -> list[dict]:
            marks = [np.flatnonzero(ids == chat.first_mark + k).tolist() for k in range(3)]
            found, plain = [], ids.tolist()
            for start, body, end in zip(*marks):
                role, text = chat.string(plain[start + 1:body]), chat.string(plain[body + 1:end])
                trained = chat.string(ids[start:end + 1][mask[start:end + 1]].tolist())
                found.append({"role": unescape(role), "text": unescape(text), "trained": unescape(trained),
                              "written_chars": len(role) + len(text) + sum(map(len, MARKS))})
            return found

        def compute(rows: pa.RecordBatch) -> list[pa.Array]:
            (ids, at), (mask, _) = list_parts(rows.column("token_ids")), list_parts(rows.column("loss_mask"))
            return [pa.array([turns(ids[a:b], mask[a:b].astype(bool)) for a, b in zip(at, at[1:])], pa.list_(turn))]

        return compute

    return add_columns(df, "token_ids", StructType([StructField("turns", ArrayType(StructType.fromDDL(
        "role string, text string, trained string, written_chars long")))]), open_task)


def digest_chats(df: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per conversation with digests of what ``read_chats`` found.

    The parts are put in order first; each task then takes them one by one and
    carries running digests, so a conversation of any length passes through.
    """
    import hashlib

    ordered = df.select(key, "part", "turns").repartition(key).sortWithinPartitions(key, "part")
    schema = StructType([StructField(key, df.schema[key].dataType)] + StructType.fromDDL(
        "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long").fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, current, started = None, None, False

        def result(kind) -> list:
            return [current, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]]

        for batch in batches:
            kinds = [batch.schema.field(0).type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            done = []
            for own, turns in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if not started or own != current:
                    if started:
                        done.append(result(kinds))
                    current, started = own, True
                    state = [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for t in turns:
                    state[0] += 1
                    state[1].update(f"{t['role']}\n{t['text']}\n".encode())
                    state[2] += len(t["trained"])
                    state[3].update(t["trained"].encode())
                    state[4] += t["written_chars"]
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names=schema.names)
        if started:
            yield pa.RecordBatch.from_arrays([pa.array([c], k) for c, k in zip(result(kinds), kinds)], names=schema.names)

    return ordered.mapInArrow(run, schema)
