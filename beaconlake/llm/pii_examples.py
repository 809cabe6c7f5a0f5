"""Generate labelled examples by inserting synthetic values into text from an unlabelled corpus.

Half of the values are PII in formats that strict patterns miss, and half are similar-looking hard
negatives. In a template, ``#`` is a digit, ``N`` a digit from 2 to 9, ``C`` the first digit of a
payment card, ``X`` a hexadecimal digit, ``W`` a word and ``L`` the Luhn check digit.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    greatest,
    length,
    lit,
    pmod,
    regexp_replace,
    substring,
    xxhash64,
)

from beaconlake.llm.corpus import arrow_schema, bounded_sample, select_id_and_text
from beaconlake.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    UNITS,
    passes_luhn,
)
from beaconlake.sources.files import materialize

DEFAULT_EXAMPLE_COUNT = 4000

_LABELLED_SCHEMA = "text string, spans array<struct<kind:string, start:long, end:long>>"
_PROSE_CHARACTERS = 400


class _Format(NamedTuple):
    """Templates for one ``kind`` (None for non-PII). Some are ambiguous without a keyword."""

    kind: str | None
    shapes: tuple[str, ...]
    cue_chance: float = 0.5


_FORMATS = (
    _Format(
        "email", ("W.W [at] W [dot] com", "W(at)W.org", "W at W dot net", "W## @ W.de")
    ),
    _Format("email", ("W{at}W{dot}edu", "W_W@W dot com", "W.W@W.example.com")),
    _Format(
        "ip",
        (
            "2XXX:XXXX:XXX:XXXX:XXXX:XX:XXXX:XXXX",
            "2001:XXX::XXXX",
            "fe80::XXX:XXX:XXXX",
        ),
    ),
    _Format("card", ("C##############L", "C###.####.####.###L", "37## ###### ####L")),
    _Format("card", ("34############L", "36###########L", "4###########L")),
    # A mistyped card number still leaks nearly all of a real one.
    _Format(
        "card", ("C###############", "C### #### #### ####", "C###-####-####-####"), 0.3
    ),
    _Format("card", ("################", "#### #### #### ####"), 0.3),
    _Format(
        "phone", ("(N##) N##-####", "N##-N##-####", "N##.N##.####", "1-N##-N##-####")
    ),
    _Format(
        "phone", ("0N# ########", "0N ## ## ## ##", "0N## ### ####", "(0N#) ####-####")
    ),
    _Format("phone", ("+1 (###) N##-####", "+N# ### #######", "+N# ## #### ####")),
    _Format("phone", ("N##-####", "N#########", "0##########"), 1.0),
    _Format(
        None,
        ("################", "####-####-####-####", "N##-N##-####", "0###-######"),
        1.0,
    ),
    _Format(
        None, ("978##########", "1############", "##################", "##############")
    ),
    _Format(
        None, ("1#########", "#########", "###########", "############", "###-####")
    ),
    _Format(
        None,
        ("0N.0N.20##", "0N/1#/19##", "0N-2#-20## 1#", "+N.###.###.###.###.###"),
        0.1,
    ),
    _Format(
        None, ("0#:##:##", "1#:##:##", "XX:XX:XX:XX:XX:XX", "W::XXW", "W::add"), 0.1
    ),
    _Format(
        None, ("XXXa##########bXXXX", "e#############fXX", "##########cXXXXXXX"), 0.1
    ),
    _Format(
        None, ("XXd################", "################aXXX", "XXXXXXf###########"), 0.1
    ),
    _Format(
        None, ("#.################", "##.##########", "W.org/W/################"), 0.1
    ),
    _Format(None, ("W at W.com", "W at W.W", "## @ #.##", "W at the dot W"), 0.0),
)
_SYMBOLS = {"#": string.digits, "N": "23456789", "C": "23456", "X": "0123456789abcdef"}


def generate_synthetic_examples(
    documents: DataFrame, n_examples: int = DEFAULT_EXAMPLE_COUNT
) -> DataFrame:
    """Generate about ``n_examples`` short texts labelled with the ``spans`` of the inserted PII.

    Context is sampled from at most that many documents. Its digits and at-signs are stripped so
    that real PII is not labelled as negative. An empty corpus yields no examples.
    """
    texts = select_id_and_text(documents).withColumn("seed", xxhash64("doc_id", "text"))
    start = pmod("seed", greatest(length("text") - _PROSE_CHARACTERS, lit(1))) + 1
    prose = regexp_replace(substring("text", start, _PROSE_CHARACTERS), "[0-9@]", "")
    passages = texts.select("seed", prose.alias("prose"))
    sample = materialize(bounded_sample(passages, n_examples, "seed"))
    n_variants = round(n_examples / max(sample.count(), 1))
    schema = arrow_schema(_LABELLED_SCHEMA)

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                _generate_example(
                    random.Random(row["seed"] + variant), row["prose"].split()
                )
                for row in batch.to_pylist()
                for variant in range(n_variants)
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    return materialize(sample.mapInArrow(generate_batches, _LABELLED_SCHEMA))


def _generate_example(rng: random.Random, words: list[str]) -> dict:
    def sample_context() -> str:
        start = rng.randrange(len(words) + 1)
        return "".join(
            f"{word} " for word in words[start : start + rng.choice((0, 6, 8, 10))]
        )

    text, spans = sample_context(), []
    for kind, templates, keyword_probability in rng.choices(_FORMATS, k=2):
        if rng.random() < keyword_probability:
            text += rng.choice(
                CONTEXT_KEYWORDS.get(kind, NON_PII_KEYWORDS)
            ) + rng.choice((" ", ": ", " no. "))
        value = _fill_template(rng, rng.choice(templates))
        if kind:
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(value)}
            )
        unit = f" {rng.choice(UNITS)}" if not kind and rng.random() < 0.15 else ""
        text += (
            value + unit + rng.choice((" ", " ", ", ", ". ", "\n")) + sample_context()
        )
    return {"text": text, "spans": spans}


def _fill_template(rng: random.Random, template: str) -> str:
    def fill_placeholder(match: re.Match) -> str:
        if match[0] == "W":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        return rng.choice(_SYMBOLS[match[0]])

    value = re.sub("[#NCXW]", fill_placeholder, template)
    if not value.endswith("L"):
        return value
    digits = re.sub("[^0-9]", "", value)
    return value[:-1] + next(
        digit for digit in string.digits if passes_luhn(digits + digit)
    )
