"""Generate synthetic training data for `pii.fit`, for use until real annotated text is available.

All names, numbers and keys are randomly generated. Only their word shapes and context matter.
"""

from __future__ import annotations

import calendar
import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hourcast.llm.pii import CUES, SPANS_SCHEMA
from hourcast.sources.formats import create_small_dataframe

# `<kind:...>` marks a span and `{a|b}` is a random choice. `%w` is a word, `%W` a capitalised word, `%U` an uppercase
# word, `%M` a month, `%H` a long hex string, `%K` a key, `%P` a password, `%A` an uppercase letter and `#` a digit.
PII_TEMPLATES = (
    "{Mr.|Mrs.|Ms.|Miss|Dr.|Prof.|Herr|Frau|Mme|Señor} <name:%W{| %W| %W| %W-%W| %A. %W}>{||,|.}",
    "{Dear|Regards,|Sincerely,|Signed,|Attn:} <name:%W{| %W| %W}>{,|.|}",
    "{my name is|My name is|Name:|named|Surname:|Nom:} <name:%W{| %W| %W}>{||,|.}",
    "<address:{#|##|###|####} %W{|| %W} {Street|Road|Avenue|Lane|Drive|Boulevard|Rd|Ave}>{||,|.}",
    "{born|born on|date of birth:|DOB:|birthday is} "
    "<birth_date:{19##-0#-1#|1#/0#/19##|1#.0#.19##|1# %M 19##|%M 1#, 19##}>",
    "{call|Phone:|tel.|mobile|fax:|||} <contact:{(###) ###-####|###-###-####|###.###.####|0### #######}>{||,|.}",
    "<contact:+{# (###) ###-####|## ### ### ####|###########}>{||,|.|!!|***}",
    "<contact:{%w|%w.%w|%w.##|%w_%w}@{%w|%w#.%w}.{com|org|net}>{||,|.|!!|***}",
    "<contact:%w {at|[at]|(at)} %w {dot|[dot]|(dot)} {com|org|net|edu}>{||,|.}",
    "{card|account|||} <account:{################|#### #### #### ####|####-####-####-####}>{||,|.|!!|***}",
    "{IBAN|IBAN:|account|} <account:%A%A##{##################| #### #### #### #### ##}>{||,|.}",
    "{SSN|SSN:|} <account:###-##-####>{||,|.}",
    "{passport|Passport:|account} <account:{%A########|#########}>{||,|.}",
    "{token|api_key|secret|key|access_token|SECRET_KEY}{ =|:| is} "
    '{<secret:%H>|<secret:%K>|"<secret:%H>"|"<secret:%K>"}',
    '{password|Password|passwd}{ =|:| is} {<secret:%P>|"<secret:%P>"}',
    "{Bearer |}<secret:%K>",
)
NON_PII_TEMPLATES = (
    "%W %W{| %W| %W %W %W %W %W}{||,|.|:}",
    "%W{.|,} %W{||,|.}",
    "%U{|!!|,|.} %U{|!!|,|.} %U{|!!|,|.}",
    "{%w|%W}{***|$$$|&&&|.***|,$$$} %w{***|$$$|&&&}",
    '%w {=|-|*|&|/} {%w|"%w"|(%w)|%w-%w|%w_%w}',
    "{at|At|is|on|Of|Of.|In.|A.} {%w|%W|at|Is|Of} {at|On|%w|%W}",
    "{#|##|###|####|#####|##.##|#,###|#,###,###|$##.##|##:##|(19##)|[##]|19##-19##|###-###}{||,|.}",
    "{#|##|###|####} {%W|%W %W|##|###|####}",
    "{on|in|since|} {20##-0#-1#|1#/0#/20##|1#.0#.20##|1# %M 20##|%M 1#, 20##}{||,|.}",
    "{version|Version} #.#{|.#|.##.#}",
    "{commit|checksum|sha256:|md5|hash|} %H",
    "{ISBN 978-#-####-####-#|order #######}",
    "{https://|www.}%w.{com|org}{|/%w|/%w/####}",
    "{#|##|###}.{#|##|###}.{##|###}.{#|##|###}{||,|.|***}",
)

_PLACEHOLDER = re.compile(r"\{([^{}]*)\}|%[wWUMHKPA]|#")
_SPAN = re.compile(r"<(\w+):([^>]*)>")


def generate_synthetic_examples(
    spark: SparkSession, n_examples: int = 1000, seed: int = 42
) -> DataFrame:
    """Generate `n_examples` rows of `text` and `spans`, each with one PII span among hard negatives."""
    rng = random.Random(seed)
    rows = [
        generate_example(rng, PII_TEMPLATES[i % len(PII_TEMPLATES)])
        for i in range(n_examples)
    ]
    return create_small_dataframe(
        spark, rows, StructType.fromDDL(f"text string, spans {SPANS_SCHEMA}")
    )


def generate_example(
    rng: random.Random, pii_template: str
) -> tuple[str, list[tuple[str, int, int]]]:
    """Generate a sentence and its spans from a template, including a distractor cue word that introduces no PII."""
    distractor_cue = f"{rng.choice(rng.choice(CUES).split())} %w"
    parts = [pii_template, distractor_cue, *rng.sample(NON_PII_TEMPLATES, 2)]
    rng.shuffle(parts)
    template = (
        "{|%W |%W %w }"
        + "{ %w | %w %w | %w, %w | %w. %W %w }".join(parts)
        + "{| %w| %w.}"
    )
    text, *span_parts = _SPAN.split(" ".join(_fill_template(rng, template).split()))
    spans = []
    for kind, value, suffix in zip(span_parts[::3], span_parts[1::3], span_parts[2::3]):
        spans.append((kind, len(text), len(text) + len(value)))
        text += value + suffix
    return text, spans


def _fill_template(rng: random.Random, template: str) -> str:
    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    def random_word() -> str:
        return random_string(string.ascii_lowercase, 1, rng.choice([4, 9, 9, 24]))

    generators = {
        "%w": random_word,
        "%W": lambda: random_string(string.ascii_uppercase, 1, 1) + random_word(),
        "%U": lambda: random_word().upper(),
        "%M": lambda: rng.choice(list(calendar.Month)).name.title(),
        "%H": lambda: random_string("0123456789abcdef", 24, 64),
        "%K": lambda: rng.choice(["", "key_", "key-"])
        + random_string(string.ascii_letters + string.digits * 2, 20, 40),
        "%P": lambda: random_string(string.ascii_letters, 4, 10)
        + random_string(string.digits, 1, 4),
        "%A": lambda: random_string(string.ascii_uppercase, 1, 1),
        "#": lambda: random_string(string.digits, 1, 1),
    }

    def expand_placeholder(match: re.Match) -> str:
        return (
            generators[match[0]]()
            if match[1] is None
            else _fill_template(rng, rng.choice(match[1].split("|")))
        )

    return _PLACEHOLDER.sub(expand_placeholder, template)
