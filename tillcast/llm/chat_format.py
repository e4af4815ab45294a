"""Format conversations as training text, checked by parsing the text again.

A turn is written as ``### role: text</turn>`` and a line break.  Each turn is first written
as it is and parsed; where the parser does not return the same role and text, because they
hold control strings or backslashes, the conflicting characters are escaped with a
backslash.  The finished conversation is parsed once more and compared with its source; a
difference stops the job.  The loss mask lists the places of the assistant's texts.

Defined cases: null roles and texts are empty; rows of a conversation are ordered by turn,
then role, then text, nulls first; repeated rows are turns of their own; a null
conversation id is a conversation; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, SEP, CLOSE = "### ", ": ", "</turn>"
END = CLOSE + "\n"
LEARNED_ROLE = "assistant"


def _escape(text: Column) -> Column:
    """Put a backslash where a control string would arise: before # and backslashes, and inside the others."""
    out = F.regexp_replace(text, r"([\\#])", r"\\$1")
    out = F.replace(out, F.lit(CLOSE), F.lit("<\\/turn>"))
    return F.replace(out, F.lit(SEP), F.lit(":\\ "))


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def parse_turn(piece: Column) -> Column:
    """(role, text, start) of one turn without its end mark; a null struct if it breaks the grammar.

    ``start`` is the number of characters before the text.
    """
    head = F.substring_index(piece, SEP, 1)
    body = F.substr(piece, F.length(head) + len(SEP) + 1)
    valid = (
        piece.startswith(OPEN) & (F.length(piece) >= F.length(head) + len(SEP))
        & ~F.substr(head, F.lit(len(OPEN) + 1)).contains(OPEN) & ~head.contains(CLOSE)
        & ~body.contains(OPEN) & ~body.contains(CLOSE)
    )
    parsed = F.struct(
        _unescape(F.substr(head, F.lit(len(OPEN) + 1))).alias("role"),
        _unescape(body).alias("text"),
        (F.length(head) + len(SEP)).alias("start"),
    )
    return F.when(valid, parsed)


def _write_turn(turn: Column) -> Column:
    """The turn as it is if that parses to the same role and text, else with escapes."""
    plain = F.concat(F.lit(OPEN), turn["role"], F.lit(SEP), turn["text"])
    safe = F.concat(F.lit(OPEN), _escape(turn["role"]), F.lit(SEP), _escape(turn["text"]))
    read = F.transform(F.array(parse_turn(plain)), lambda p: (p["role"] == turn["role"]) & (p["text"] == turn["text"]))[0]
    return F.when(F.coalesce(read, F.lit(False)), plain).otherwise(safe)


def parse_conversation(formatted: Column) -> Column:
    """The turns of a formatted conversation: role, text, start as in ``parse_turn``."""
    pieces = F.split(formatted, END)
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), parse_turn)


def format_conversations(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """Per conversation: key, ``formatted`` text and ``loss_mask``, (start, length) of learned texts.

    Places count characters from 1.
    """
    turn = F.struct(
        turns["turn"].alias("turn"), F.coalesce(turns["role"], F.lit("")).alias("role"), F.coalesce(turns["text"], F.lit("")).alias("text")
    )
    written = turns.select(turns[key].alias("key"), turn.alias("t")).select("key", "t", _write_turn(F.col("t")).alias("out"))
    whole = written.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("t", "out"))).alias("turns"))
    whole = whole.select("key", "turns", F.concat(F.array_join("turns.out", END), F.lit(END)).alias("formatted"))
    whole = whole.select("*", parse_conversation(F.col("formatted")).alias("read"))
    same = (F.col("read.role") == F.col("turns.t.role")) & (F.col("read.text") == F.col("turns.t.text"))

    def step(state: Column, item: Column) -> Column:
        """Add the turn's span and move past it."""
        span = F.struct((state["at"] + item["read"]["start"]).alias("start"), (F.length(item["turns"]["out"]) - item["read"]["start"]).alias("length"))
        spans = F.when(item["read"]["role"] == LEARNED_ROLE, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct((state["at"] + F.length(item["turns"]["out"]) + len(END)).alias("at"), spans.alias("spans"))

    begin = F.struct(F.lit(1).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    spans = F.aggregate(F.arrays_zip("read", "turns"), begin, step, lambda state: state["spans"])
    checked = F.when(F.coalesce(same, F.lit(False)), F.col("formatted")).otherwise(
        F.raise_error(F.lit("a formatted conversation does not parse back to its turns")).cast("string")
    )
    return whole.select(F.col("key").alias(key), checked.alias("formatted"), spans.alias("loss_mask"))


def read_back(formatted: DataFrame, key: str = "conv_id") -> DataFrame:
    """What formatted conversations hold: turns and learned texts, as counts and digests."""
    turns = F.transform(parse_conversation(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.transform("loss_mask", lambda s: _unescape(F.substr(F.col("formatted"), s["start"], s["length"])))
    out = formatted.select(
        F.col(key), turns.alias("turns"), F.array_join(learned, "").alias("learned"), F.length("formatted").cast("long").alias("formatted_chars")
    )
    return out.select(
        key,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
