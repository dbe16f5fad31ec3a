"""Generate synthetic labelled examples for training the span model when no annotated PII is available.

Each example is a value in a random context. Values are generated from templates, in which ``#`` is a digit, ``a`` and
``A`` are letters, ``h`` is a hexadecimal digit, ``*`` is a letter or digit, ``?`` is the Luhn check digit of the
preceding digits, and ``\\`` escapes the next character.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    create_map,
    length,
    lit,
    pmod,
    regexp_extract_all,
    regexp_replace,
    replace,
    right,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from flatgauge.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    luhn_checksum,
)
from flatgauge.llm.spans import bind, span

_LETTERS = "abcdefghijklmnopqrstuvwxyz"
_DIGITS = "0123456789"
_ALPHABETS = {
    "#": _DIGITS,
    "a": _LETTERS,
    "A": _LETTERS.upper(),
    "h": f"{_DIGITS}abcdef",
    "*": _LETTERS + _LETTERS.upper() + _DIGITS,
}
_PREFIX_TEMPLATES = ("", "Aaaa aaaaaa ", "aa, aaé.\n", "aaaa (", "aa #.# aaa ")
_SEPARATORS = (" ", ": ", "=", ' = "', " is ", ": '")
_SUFFIX_TEMPLATES = ("", " aaa aaaaa", ".\nAaa", ", aaaa", '" aa', ") aaa", "!! AAA")

# Templates that are PII in any context.
UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "aaaa.aaaaa@aaaaa.aaa",
        "aéaa.##@aaaa#.aaaaaaa.aa",
        "aaaaa [\\at] aaaa [dot] aaa",
        "aüaa(\\at)aaaaaa.aa",
    ),
    "ip": (
        *(
            "1##.##.#.1##",
            "##.1##.1##.##",
            "2hhh:hhhh:hhh:h:hh:hhhh:hhh:hhhh",
            "fe80::hhhh:hhh:hhhh:hhhh",
        ),
        *("2hhh:hhh::hh:h", "200#:hhh::hhhh:hhhh", "2###:####:##::#"),
    ),
    "card": (
        "4##############?",
        "5##############?",
        "4### #### #### ###?",
        "5###.####.####.###?",
        "37## ###### ####?",
    ),
    "phone": (
        *(
            "+1 (###) ###-####",
            "+1-###-###-####",
            "+## ### ### ####",
            "+## # ## ## ## ##",
            "+## ## #######",
        ),
        *("(###) ###-####", "(0##) #### ####", "0# ## ## ## ##", "0### ### ## ##"),
    ),
    "secret": (
        "\\AKI\\AAA#AAAA#AAAA#AAA",
        "\\AKI\\A" + "A" * 16,
        "g\\hp_" + "*" * 36,
        "sk_live_" + "*" * 24,
    ),
}
# Templates that are PII only when preceded by a context keyword for their kind.
AMBIGUOUS_TEMPLATES = {
    "card": ("4###############", "5### #### #### ####"),
    "phone": ("##########", "###-###-####", "###.###.####", "### ####", "0##/#######"),
    "secret": (
        "h" * 18,
        "h" * 32,
        "h" * 40,
        "h" * 64,
        "*" * 12,
        "*" * 22,
        "*" * 43,
        "aaaaaa##",
        "Aaaa!aa#",
    ),
}
# Templates that are never PII: dates, times, amounts, versions, codes, paths and plain words.
NON_PII_TEMPLATES = (
    *(
        "20##-0#-1#",
        "1#.0#.20##",
        "0#/1#/19##",
        "19##-20##",
        "1#:3#:2#",
        "20##-0#-1# 1#:3#:2#",
        "##",
        "###",
        "####",
    ),
    *(
        "#.#",
        "##.##",
        "# ### ###",
        "##.###.###",
        "###-###",
        "+#.###",
        "+## ###",
        "#.##.#",
        "##.#.1####.9##",
    ),
    *(
        "978-#-####-####-#",
        "## ## ### ## ## ###",
        "9###############",
        "1############",
        "######",
    ),
    *(
        "hhhhhhhh-hhhh-hhhh-hhhh-hhhhhhhhhhhh",
        "\\https://aaaaaa.aaa/aaaa/20##/aaaaaaaa",
        "aaaaa_aaaaaaa_aaaa_v#",
    ),
    *(
        "aaaaaaaa",
        "Aaaaaaaaaaa,",
        "AAAAAAAAAAAAAAAAAAAA",
        "aaa::aaaaaa",
        "aaaaaa-aaaaaaaa-20##",
    ),
)


def generate_synthetic_examples(
    spark: SparkSession, count: int, seed: int = 42
) -> DataFrame:
    """Generate rows (text, spans), where ``spans`` labels the PII as (start, end, kind)."""

    def random_choice(options: Column | Sequence[str], *salt: Column | str) -> Column:
        options = (
            options if isinstance(options, Column) else _string_array_literal(options)
        )
        return options[
            pmod(xxhash64(lit(seed), "id", *map(lit, salt)), size(options)).cast("int")
        ]

    alphabets = create_map(
        *(
            part
            for key, value in _ALPHABETS.items()
            for part in (lit(key), _string_array_literal(value))
        )
    )

    def render_template(template: Column, salt: str) -> Column:
        symbols = regexp_extract_all(template, lit(r"(?s)\\?."), 0)
        chars = transform(
            symbols,
            lambda symbol, i: coalesce(
                random_choice(alphabets[symbol], salt, i), right(symbol, lit(1))
            ),
        )
        return array_join(chars, "")

    # One value in five is directly followed by another, a hard case in which generators may merge the two spans.
    neighbours = [
        f"{kind}\t{template}"
        for kind, templates in UNAMBIGUOUS_TEMPLATES.items()
        for template in templates
    ]
    sampled_specs = spark.range(count, numPartitions=4).select(
        "id",
        split(random_choice(_build_example_specs(), "recipe"), "\t").alias("recipe"),
        split(
            random_choice(neighbours + ["\t"] * 4 * len(neighbours), "neighbour"), "\t"
        ).alias("neighbour"),
    )
    keyword = random_choice(F.slice("recipe", 3, size("recipe")), "cue")
    keyword_prefix = when(
        keyword != "", concat(keyword, random_choice(_SEPARATORS, "joint"))
    ).otherwise("")
    parts = sampled_specs.select(
        concat(
            render_template(random_choice(_PREFIX_TEMPLATES, "opening"), "before"),
            keyword_prefix,
        ).alias("before"),
        _with_luhn_digit(render_template(col("recipe")[1], "first")).alias("first"),
        when(col("neighbour")[0] != "", " ").otherwise("").alias("between"),
        _with_luhn_digit(render_template(col("neighbour")[1], "second")).alias(
            "second"
        ),
        render_template(random_choice(_SUFFIX_TEMPLATES, "closing"), "after").alias(
            "after"
        ),
        array(col("recipe")[0], col("neighbour")[0]).alias("kinds"),
    )
    text_columns = parts.columns[:-1]
    end_offsets = [
        length(concat(*text_columns[: i + 1])) for i in range(len(text_columns))
    ]
    labels = [
        span(end_offsets[2 * i], end_offsets[2 * i + 1]).withField(
            "kind", col("kinds")[i]
        )
        for i in range(2)
    ]
    spans = F.filter(array(*labels), lambda label: label["kind"] != "")
    return parts.select(concat(*text_columns).alias("text"), spans.alias("spans"))


def _with_luhn_digit(rendered: Column) -> Column:
    def fill_check_digit(value: Column) -> Column:
        check_digit = (
            10 - luhn_checksum(concat(regexp_replace(value, "[^0-9]", ""), lit("0")))
        ) % 10
        return replace(value, lit("?"), check_digit.cast("string"))

    return bind(rendered, fill_check_digit)


def _string_array_literal(values: Sequence[str]) -> Column:
    return split(lit("\0".join(values)), "\0")


def _build_example_specs() -> list[str]:
    """Return tab-separated specs: a label (empty for non-PII), a template, and the keywords that may precede it."""
    neutral_keywords = (*NON_PII_KEYWORDS, *[""] * len(NON_PII_KEYWORDS))
    specs = [("", template, *neutral_keywords) for template in NON_PII_TEMPLATES]
    for kind, keywords in CONTEXT_KEYWORDS.items():
        specs += [
            (kind, template, *keywords, *[""] * 2 * len(keywords))
            for template in UNAMBIGUOUS_TEMPLATES[kind]
        ]
        specs += [
            (kind, template, *keywords)
            for template in AMBIGUOUS_TEMPLATES.get(kind, ())
        ]
        specs += [
            ("", template, *neutral_keywords)
            for template in AMBIGUOUS_TEMPLATES.get(kind, ())
        ]
    return ["\t".join(spec) for spec in specs]
