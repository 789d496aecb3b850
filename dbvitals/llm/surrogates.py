"""Pseudonymise personal data (PII) with keyed, format-preserving surrogates.

Each surrogate comes from a random generator seeded with the entity's HMAC, so it cannot be
predicted or reversed without the key. Names keep their gender and script, and numbers keep their
format and valid checksums. Surrogates are checked against each other and against the real values
across the corpus, and regenerated on collision. As a result, an entity always maps to the same
surrogate, no two entities share one, and no surrogate equals another entity's real value.
"""

import hmac
import ipaddress
import random
import string
import unicodedata
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbvitals.llm.entities import Mention, find_mentions, iban_remainder, luhn_checksum
from dbvitals.llm.frames import Columns, batched_column, run_with_cleanup, map_batches
from dbvitals.llm.person_names import detect_script
from dbvitals.operators.sets import union_all
from dbvitals.operators.skew import skew_aware_join
from dbvitals.sources.scratch import materialize

MAX_ATTEMPTS = 40
# From this attempt on, enlarge the format's value space to make collisions less likely.
_WIDEN_FROM_ATTEMPT = 4

_ENTITY_KEY = ["kind", "value"]
_REWRITTEN_SCHEMA = (
    "text string, entities array<struct<kind: string, start: bigint, end: bigint>>"
)


def replace_entities(
    docs: DataFrame, key: str, spans_as: str | None = "entities"
) -> DataFrame:
    """Replace PII in `text` and list each surrogate's `kind`, `start` and `end` in the new text.

    Replaces emails, phone, card, bank account and social security numbers, IP addresses,
    credentials and personal names. All other characters are unchanged, and null text stays null.
    No id column is required: duplicate rows are rewritten identically. Other columns are preserved,
    except that one named `spans_as` is overwritten with the spans.

    Collision resolution shuffles only the entities, and joins back only the few that were retried.
    """
    if not key:
        raise ValueError("surrogates need a key")
    input_df = docs.drop(spans_as) if spans_as else docs
    wrapped_df = input_df.select(
        F.struct("*").alias("row"), F.xxhash64("text").alias("version")
    )
    retries_df = run_with_cleanup(
        docs.sparkSession, lambda: _collect_retries_by_text(wrapped_df, key)
    )

    def rewrite_batch(batch: pa.RecordBatch) -> Columns:
        texts = [None] * len(batch)
        entities = [[] for _ in range(len(batch))]
        for row_idx, text, mentions in find_mentions(batch["text"]):
            retries = batch["redrawn"][row_idx].as_py() or []
            attempts = {
                (retry["kind"], retry["value"]): retry["attempt"] for retry in retries
            }
            texts[row_idx], entities[row_idx] = _rewrite_text(
                text, mentions, attempts, key
            )
        return {"text": texts, "entities": entities}

    rewritten_col = batched_column(
        rewrite_batch, _REWRITTEN_SCHEMA, F.col("row.text"), redrawn=F.col("redrawn")
    )
    rewritten_df = skew_aware_join(
        wrapped_df, retries_df, ["version"], "left"
    ).withColumn("new", rewritten_col)
    updated_row = F.col("row").withField("text", F.coalesce("new.text", "row.text"))
    span_cols = [F.col("new.entities").alias(spans_as)] if spans_as else []
    return rewritten_df.withColumn("row", updated_row).select("row.*", *span_cols)


def resolve_collisions(entities_df: DataFrame, key: str) -> DataFrame:
    """Return the first collision-free `surrogate` and its `attempt` per distinct `kind` and `value`.

    If several values generate the same surrogate in one pass, it is assigned to the smallest value.
    """
    pending_df = materialize(entities_df.select(_ENTITY_KEY).distinct())
    reserved_dfs = [pending_df.withColumnRenamed("value", "surrogate")]
    resolved_dfs = []
    for attempt in range(MAX_ATTEMPTS):
        candidates_df = _with_surrogates(pending_df, attempt, key)
        available_df = candidates_df.join(
            union_all(reserved_dfs), ["kind", "surrogate"], "left_anti"
        )
        assigned_df = materialize(
            available_df.groupBy("kind", "surrogate").agg(F.min("value").alias("value"))
        )
        resolved_dfs.append(assigned_df.withColumn("attempt", F.lit(attempt)))
        reserved_dfs.append(assigned_df.drop("value"))
        pending_df = materialize(pending_df.join(assigned_df, _ENTITY_KEY, "left_anti"))
        if pending_df.isEmpty():
            return union_all(resolved_dfs)
    raise ValueError(
        f"too many entities of the kind {pending_df.first().kind} to keep them distinct"
    )


def _with_surrogates(entities_df: DataFrame, attempt: int, key: str) -> DataFrame:
    def generate_batch(batch: pa.RecordBatch) -> list[tuple]:
        entities = zip(
            batch["kind"].to_pylist(), batch["value"].to_pylist(), strict=True
        )
        return [
            (kind, value, generate_surrogate(kind, value, attempt, key))
            for kind, value in entities
        ]

    return map_batches(
        entities_df,
        generate_batch,
        "kind string, value string, surrogate string",
        ["value"],
    )


def _collect_retries_by_text(wrapped_df: DataFrame, key: str) -> DataFrame:
    """Return the entities whose first surrogate collided, grouped by text hash (`version`)."""

    def detect_entities(batch: pa.RecordBatch) -> list[tuple]:
        return [
            (batch["version"][row_idx].as_py(), *entity)
            for row_idx, _, mentions in find_mentions(batch["text"])
            for entity in dict.fromkeys(
                (mention.kind, mention.value) for mention in mentions
            )
        ]

    texts_df = wrapped_df.select("version", "row.text").dropna()
    mentions_df = materialize(
        map_batches(
            texts_df, detect_entities, "version bigint, kind string, value string"
        )
    )
    retries_df = materialize(resolve_collisions(mentions_df, key).filter("attempt > 0"))
    retries_agg = F.collect_set(F.struct(*_ENTITY_KEY, "attempt")).alias("redrawn")
    return (
        skew_aware_join(mentions_df, retries_df, _ENTITY_KEY)
        .groupBy("version")
        .agg(retries_agg)
    )


def _rewrite_text(
    text: str,
    mentions: list[Mention],
    attempts: Mapping[tuple[str, str], int],
    key: str,
) -> tuple[str, list[tuple[str, int, int]]]:
    parts, spans, read_pos, write_pos = [], [], 0, 0
    for start, end, kind, value in mentions:
        surrogate = generate_surrogate(kind, value, attempts.get((kind, value), 0), key)
        replacement = _match_mention_format(kind, surrogate, text[start:end], value)
        parts += [text[read_pos:start], replacement]
        read_pos, write_pos = end, write_pos + start - read_pos + len(replacement)
        spans.append((kind, write_pos - len(replacement), write_pos))
    return "".join(parts) + text[read_pos:], spans


def generate_surrogate(kind: str, value: str, attempt: int, key: str) -> str:
    """Generate a deterministic surrogate of the same kind and format as `value`."""
    rng = random.Random(
        hmac.digest(key.encode(), f"{kind} {attempt} {value}".encode(), "sha256")
    )
    padding = "0" * max(attempt - _WIDEN_FROM_ATTEMPT + 1, 0)
    match kind:
        case "email":
            local_part, _, domain = value.rpartition("@")
            return f"{_randomise_characters(local_part + padding, rng)}@{generate_surrogate('domain', domain, 0, key)}"
        case "domain":
            name, _, tld = value.rpartition(".")
            return f"{_randomise_characters(name, rng)}.{tld}"
        case "card":
            number = value[0] + _randomise_characters(value[1:-1], rng)
            return f"{number}{-luhn_checksum(number + '0') % 10}"
        case "iban":
            account = _randomise_characters(value[4:], rng)
            return f"{value[:2]}{98 - iban_remainder(value[:2] + '00' + account):02d}{account}"
        case "ipv4":
            # Use the reserved, unassigned 240.0.0.0/4 block until collisions force a wider range.
            network = 0 if padding else 0xF0000000
            return str(ipaddress.IPv4Address(network | rng.getrandbits(32)))
        case "ipv6":
            return ipaddress.IPv6Address(
                0x20010DB8 << 96 | rng.getrandbits(96)
            ).compressed
        case "phone" | "ssn":
            first_digit = value[0] if value[0] in "01" else rng.choice("23456789")
            return first_digit + _randomise_characters(value[1:], rng)
        case "secret" if (
            set(value) <= set(string.hexdigits.lower()) and not value.isdigit()
        ):
            return "".join(rng.choices(string.hexdigits[:16], k=len(value + padding)))
        case "secret":
            return _randomise_characters(value + padding, rng)
    return _generate_name(kind, value, attempt, rng)


def _generate_name(kind: str, value: str, attempt: int, rng: random.Random) -> str:
    script = detect_script(value)
    if script is None:
        return _randomise_characters(value + value[-1] * attempt, rng)
    known_names, suffix = {
        "female_name": (script.female, script.female_ending),
        "male_name": (script.male, script.male_ending),
        "family_name": ((), script.family_ending),
    }[kind]
    if known_names and attempt == 0:
        return rng.choice(known_names)
    return script.invent(suffix, 2 + attempt // 2, rng)


def _randomise_characters(text: str, rng: random.Random) -> str:
    """Replace each digit and letter with a random one of the same class, case and script."""
    return "".join(rng.choice(_get_character_class(character)) for character in text)


def _get_character_class(character: str) -> str:
    for alphabet in (string.digits, string.ascii_lowercase, string.ascii_uppercase):
        if character in alphabet:
            return alphabet
    if not character.isalnum():
        return character

    def get_properties(symbol: str) -> tuple[str, str, int]:
        script = unicodedata.name(symbol, "").partition(" ")[0]
        return script, unicodedata.category(symbol), len(symbol.upper())

    block = ord(character) & ~0x3F
    properties = get_properties(character)
    return "".join(
        symbol
        for symbol in map(chr, range(block, block + 64))
        if get_properties(symbol) == properties
    )


def _match_mention_format(
    kind: str, surrogate: str, mention_text: str, value: str
) -> str:
    """Apply the original mention's case, separators and inflection to the surrogate."""
    if kind.endswith("_name"):
        inflected = surrogate + mention_text.lower()[len(value) :]
        return inflected.upper() if mention_text.isupper() else inflected.capitalize()
    if kind in ("card", "iban", "phone", "ssn"):
        surrogate_chars = iter(surrogate)
        return "".join(
            next(surrogate_chars) if char.isalnum() else char for char in mention_text
        )
    return (
        surrogate.upper() if kind != "secret" and mention_text.isupper() else surrogate
    )
