"""Formats conversations of typed content parts as training text with a loss mask.

Text parts keep their text; image, audio and document parts become placeholders
in the order of their attachments, each with the number of tokens that it will
expand to. Control strings inside texts are escaped so that they can't end or
open a turn, and are restored when read back. Everything runs as built-in column
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, BODY, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
TRAINED_ROLE = "assistant"

PATCH_PIXELS = 28
AUDIO_TOKENS_PER_SECOND = 25
TOKENS_PER_PAGE = 800

PART = "struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
# A control string of this or another common template: its first character, any
# escaping backslashes, and the rest.
CONTROL = r"([<\[])(\\*)(\||/?s>|/?INST\])"
ESCAPED = r"([<\[])\\(\\*)(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """``text`` with one backslash more in every control string, escaped or not; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), CONTROL, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def text_part(text: Column) -> Column:
    """A content part that holds only text."""
    return F.struct(F.lit("text"), text, *[F.lit(None)] * 5).cast(PART)


def expanded_tokens(part: Column) -> Column:
    """Tokens that an attachment's placeholder expands to; unknown sizes count as 0."""
    tiles = F.ceil(part["width"] / PATCH_PIXELS) * F.ceil(part["height"] / PATCH_PIXELS)
    count = (
        F.when(part["kind"] == "image", tiles)
        .when(part["kind"] == "audio", F.ceil(part["seconds"] * AUDIO_TOKENS_PER_SECOND))
        .when(part["kind"] == "document", part["pages"] * TOKENS_PER_PAGE)
    )
    return F.coalesce(count, F.lit(0)).cast("bigint")


def _is_text(part: Column) -> Column:
    return F.coalesce(part["kind"], F.lit("text")) == "text"


def _piece(text: Column, in_loss: Column) -> Column:
    return F.struct(text.alias("text"), in_loss.alias("in_loss"))


def format_conversations(messages: DataFrame) -> DataFrame:
    """``conv_id``, ``pieces`` and ``attachments`` of every conversation.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``content``, an array of
    parts. Rows go by turn, null first, and ties by role and content; repeated
    rows are turns of their own. The pieces' texts, joined, are the training text;
    ``in_loss`` marks the assistant's own text. Null roles and texts are empty.
    ``attachments`` lists reference, kind and tokens of each placeholder in order.
    """
    turns = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("content", F.array().cast(f"array<{PART}>")).alias("content")))).alias("turns"))

    def visit(turn: Column) -> Column:
        trained = turn["role"] == TRAINED_ROLE

        def part(value: Column, place: Column) -> Column:
            mark = F.concat(F.lit("<|"), value["kind"], F.lit("|>"))
            own = F.when(_is_text(value), _piece(escape(value["text"]), trained)).otherwise(_piece(mark, F.lit(False)))
            return F.when(place == 0, F.array(own)).otherwise(F.array(_piece(F.lit("\n"), F.lit(False)), own))

        head = F.array(_piece(F.concat(F.lit(TURN), escape(turn["role"]), F.lit(BODY)), F.lit(False)))
        return F.concat(head, F.flatten(F.transform(turn["content"], part)), F.array(_piece(F.lit(END + "\n"), F.lit(False))))

    files = F.filter(F.flatten(F.col("turns.content")), lambda part: ~_is_text(part))
    return turns.select(
        "conv_id", F.flatten(F.transform("turns", visit)).alias("pieces"),
        F.transform(files, lambda part: F.struct(part["ref"].alias("ref"), part["kind"].alias("kind"), expanded_tokens(part).alias("n_tokens"))).alias("attachments"))


def read_turns(formatted: Column) -> Column:
    """Role and text of every turn, read back from a training text."""
    turns = F.split(formatted, TURN.replace("|", r"\|"), -1)
    return F.transform(F.slice(turns, F.lit(2), F.greatest(F.size(turns) - 1, F.lit(0))), lambda turn: F.struct(
        unescape(F.substring_index(turn, BODY, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(turn, BODY, -1), END, 1)).alias("text")))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format text conversations (``conv_id``, ``turn``, ``role``, ``text``) and digest what is read back.

    ``turns_sha256`` covers all roles and texts, ``loss_sha256`` and ``loss_chars``
    the text that the loss covers; ``formatted_chars`` is the training text's length.
    """
    messages = conversations.select("conv_id", "turn", "role", F.array(text_part(F.col("text"))).alias("content"))
    trained = F.transform(F.filter("pieces", lambda piece: piece["in_loss"]), lambda piece: unescape(piece["text"]))
    read = format_conversations(messages).select(
        "conv_id", F.array_join("pieces.text", "").alias("formatted"), F.array_join(trained, "").alias("loss"), "attachments")
    turns = read_turns(F.col("formatted"))
    return read.withColumn("turns", turns).select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
        F.coalesce(F.aggregate("attachments", F.lit(0).cast("bigint"), lambda n, file: n + file["n_tokens"]), F.lit(0)).alias("attachment_tokens"))
