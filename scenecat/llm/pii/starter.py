"""Synthetic training data for bootstrapping the PII detector until real annotations exist.

All values are fake. In a template, ``#`` expands to a digit, ``^`` to a hexadecimal digit, ``*`` to
a letter or digit, ``~`` to a word, and ``?`` to a Luhn check digit.
"""

import string
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from scenecat.functions.evaluation import let
from scenecat.llm.pii.patterns import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    has_context_keyword,
    passes_luhn,
)
from scenecat.llm.pii.spans import CONTEXT_CHARS
from scenecat.session import repartition_across_cores

# Templates that are PII regardless of context.
_PII_TEMPLATES = {
    "email": (
        *(
            "~ [at] ~ [dot] com",
            "~.~(at)~.org",
            "~ at ~ dot net",
            "~##@~ dot com",
            "~ @ ~.de",
        ),
        *(
            "~%40~.fr",
            "~@~.com",
            "~_~ {at} ~ {dot} edu",
            "~ AT ~ DOT co DOT uk",
            "~[at]~.es",
        ),
    ),
    "ip": (
        *(
            "1##[.]##[.]#[.]1##",
            "## dot 1## dot ## dot #",
            "##.1##.##[.]##",
            "1##(.)#(.)#(.)##",
        ),
        *(
            "2^^^:^^^:^^^^::^^^^",
            "2^^^:^^^^:^^:^^^^:^^^^:^^^:^^^^:^^^^",
            "fe80::^^^^:^^^^:^^^",
        ),
        *("2^^^:^^^::#", "1##.##.1##.##"),
    ),
    "card": (
        *("4###.####.####.###?", "5###/####/####/###?", "4### - #### - #### - ###?"),
        *(
            "37##.######.####?",
            "4### #### #### ###?",
            "5##############?",
            "6011_####_####_###?",
        ),
    ),
    "phone": (
        *(
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "(###)###-####",
            "1-###-###-####",
        ),
        *("0# ## ## ## ##", "0#.##.##.##.##", "(0##) #### ####", "(+##) ### ### ###"),
        *("+## ###/#######", "+# (###) ###-####"),
    ),
    "secret": (
        *(
            "ghp_#" + "*" * 35,
            "sk-#" + "*" * 39,
            "AKIA#" + "*" * 15,
            "xoxb-########-" + "*" * 24,
        ),
        ".".join(("eyJ" + "*" * 17, "eyJ#" + "*" * 40, "*" * 43)),
        "\n".join(
            ("-----BEGIN PRIVATE KEY-----", "#" + "*" * 63, "-----END PRIVATE KEY-----")
        ),
    ),
}

# Templates that are PII only when preceded by a context keyword.
_AMBIGUOUS_TEMPLATES = {
    "email": ("~ at ~.com", "~ at ~.org"),
    "phone": (
        "##########",
        "###-####",
        "### ### ###",
        "0###/#######",
        "0#### ######",
        "0########",
    ),
    "card": ("4###-####-####-####", "5### #### #### ####"),
    "secret": (
        *("^" * 32, "^" * 40, "^" * 64, "#" + "*" * 23, "#" + "*" * 42 + "="),
        *("~####!", "***#****", "^^^^^^^^-^^^^-4^^^-^^^^-^^^^^^^^^^^^"),
    ),
}

# Hard negatives: prose, dates, amounts, ranges, times, versions, code and serial numbers.
_NON_PII_TEMPLATES = (
    *("~ at ~.~", "~.~ at ~.~", "~ at ##.##", "~ at ~.~.~", "~@#.##"),
    *(
        "20##-0#-1#",
        "1#.0#.19##",
        "0#/2#/20##",
        "19##-20##",
        "20##-1#-0# 1#:##",
        "(19##) ##-###",
    ),
    *(
        "# ### ###",
        "##.###.###",
        "####.#####",
        "### - ####",
        "## ## ### # ##",
        "#.# #.## ##.#",
    ),
    *("1#:##:##", "^^:^^:^^:^^", "3##.9##.#.##", "#.#.####.###", "978-#-###-#####-#"),
    *("#######", "########", "############", "################", "#### #### #### ####"),
    *("1###############", "20## 20## 20## 19##", "#####-####", "####-#####-##"),
    *("~/~/20##/0#/~-~-~", "~_~_~_20##_~_v#", "https://~.org/~/~-~-#####"),
)

_NEUTRAL_PREFIXES = ("", "and", "see", "it was", "von", "pour", "|", "\n")
_SEPARATORS = (" ", ": ", " is ", ". ", " me on ", "=", ' = "')
_SUFFIXES = ("", ".", ", and so on", " today", "\n", " | next", '"')

_ALPHANUMERIC = string.ascii_letters + string.digits


def generate_synthetic_examples(spark: SparkSession, count: int = 8000) -> DataFrame:
    """Generate ``count`` synthetic sentences as ``text`` with ``spans`` (start, stop, kind)."""
    return _insert_sentences(
        spark.range(count).selectExpr("id", "'' AS head", "'' AS tail")
    )


def inject_synthetic_examples(docs: DataFrame, sample_size: int = 8000) -> DataFrame:
    """Sample about ``sample_size`` texts and insert a synthetic sentence at a word boundary in each.

    Only the inserted sentence is marked ``reviewed``, since the rest may contain PII missing from
    ``spans``. Sampling is hash-based, texts are deduplicated, and null texts are dropped.
    """
    texts_df = docs.selectExpr("string(text) AS text").dropna()
    sample_df = texts_df.where(
        f"pmod(xxhash64(text), {max(docs.count(), 1)}) < {sample_size}"
    )
    word_offset = "int(pmod(xxhash64(text, 1), regexp_count(text, ' ') + 1))"
    # A preceding keyword could contradict the sentence's label, so insert at the start instead.
    has_keyword = has_context_keyword(
        chain(*CONTEXT_KEYWORDS.values(), NON_PII_KEYWORDS),
        f"right(ahead, {CONTEXT_CHARS})",
    )
    head = let(
        "ahead",
        f"substring_index(text, ' ', {word_offset})",
        f"if({has_keyword}, '', ahead)",
    )
    split_df = repartition_across_cores(sample_df.distinct()).selectExpr(
        "shiftrightunsigned(xxhash64(text, 2), 1) AS id",
        f"{head} || ' ' AS head",
        "' ' || substr(text, length(head)) AS tail",
    )
    return _insert_sentences(split_df)


def _insert_sentences(split_df: DataFrame) -> DataFrame:
    """Insert a synthetic sentence, seeded by ``id``, between each row's ``head`` and ``tail``."""
    cases = [
        *(
            (template, kind, CONTEXT_KEYWORDS[kind] + _NEUTRAL_PREFIXES)
            for kind, template in _flatten_templates(_PII_TEMPLATES)
        ),
        *(
            (template, kind, CONTEXT_KEYWORDS[kind])
            for kind, template in _flatten_templates(_AMBIGUOUS_TEMPLATES)
        ),
        *(
            (template, "", NON_PII_KEYWORDS + 2 * _NEUTRAL_PREFIXES)
            for _, template in _flatten_templates(_AMBIGUOUS_TEMPLATES)
        ),
        *(
            (template, "", NON_PII_KEYWORDS + 2 * _NEUTRAL_PREFIXES + ("call", "mail"))
            for template in _NON_PII_TEMPLATES
        ),
    ]
    case_structs = ", ".join(
        f"named_struct('shape', {template!r}, 'kind', {kind!r}, 'leads', {';'.join(prefixes)!r})"
        for template, kind, prefixes in cases
    )
    rendered = f"""array_join(transform(split(shape, ''), (mark, n) -> CASE mark
        WHEN '#' THEN string(pmod(xxhash64(id, n), 10))
        WHEN '^' THEN lower(hex(pmod(xxhash64(id, n), 16)))
        WHEN '*' THEN substr('{_ALPHANUMERIC}', 1 + pmod(hash(id, n), {len(_ALPHANUMERIC)}), 1)
        WHEN '~' THEN left(translate(md5(id || '/' || n), '0123456789', 'ghiklmnopr'),
            int(2 + pmod(xxhash64(id, n), 8)))
        ELSE mark END), '')"""
    is_luhn_valid = passes_luhn("regexp_replace(drawn, '[^0-9]', '') || last")
    value = f"replace(drawn, '?', string(filter(sequence(0, 9), last -> {is_luhn_valid})[0]))"
    # Card numbers are often followed by an expiry date, which makes the strict rule miss them.
    suffixes = f"if(kind = 'card', array{(*_SUFFIXES, ' 12/29', ' 0927 123')}, array{_SUFFIXES})"
    templates_df = split_df.selectExpr(
        "*", f"inline(array(array({case_structs})[id % {len(cases)}]))"
    )
    sentences_df = templates_df.selectExpr(
        "kind",
        f"head || {_choose_by_hash('split(leads, chr(59))', -1)} || {_choose_by_hash(f'array{_SEPARATORS}', -2)} AS lead",
        f"{let('drawn', rendered, value)} AS value",
        f"{_choose_by_hash(suffixes, -3)} AS ending",
        "head",
        "tail",
    )
    span = "named_struct('start', length(lead), 'stop', length(lead || value), 'kind', kind)"
    return sentences_df.selectExpr(
        "lead || value || ending || tail AS text",
        f"if(kind = '', array(), array({span})) AS spans",
        "named_struct('start', length(head), 'stop', length(lead || value || ending)) AS reviewed",
    )


def _flatten_templates(
    templates_by_kind: dict[str, tuple[str, ...]],
) -> list[tuple[str, str]]:
    return [
        (kind, template)
        for kind, templates in templates_by_kind.items()
        for template in templates
    ]


def _choose_by_hash(choices: str, salt: int) -> str:
    return let(
        "choices", choices, f"choices[pmod(xxhash64(id, {salt}), size(choices))]"
    )
