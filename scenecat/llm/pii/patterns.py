"""PII patterns: strict rules, high-recall candidate patterns and candidate features."""

from collections.abc import Iterable

from scenecat.functions.evaluation import let
from scenecat.llm.pii.spans import matches

STRICT_KINDS = ("email", "ip", "card", "phone")

# Rules cannot distinguish secrets from checksums, so only the classifier detects secrets.
KINDS = (*STRICT_KINDS, "secret")

_DIGITS = "regexp_replace(hit.value, '[^0-9]', '')"
_OCTETS_VALID = (
    "forall(split(hit.value, '[^0-9]+'), n -> (try_cast(n AS int) <= 255) IS TRUE)"
)


def passes_luhn(digits: str) -> str:
    """Return a SQL predicate that validates a digit string with the Luhn checksum."""
    terms = f"""transform(split(reverse({digits}), ''), (digit, n) ->
        ascii(if(n % 2 = 0, digit, translate(digit, '0123456789', '0246813579'))) - 48)"""
    return f"aggregate({terms}, 0, (total, term) -> total + term) % 10 = 0"


# The strict regex and validation predicate for each kind.
# Lookbehinds and possessive quantifiers do not change the matches; they prevent quadratic runtime
# and stack overflows on long character runs.
_RULES = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    "ip": (r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _OCTETS_VALID),
    "card": (
        r"[0-9](?:[ -]?[0-9])++",
        f"length({_DIGITS}) BETWEEN 13 AND 19 AND {passes_luhn(_DIGITS)}",
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", f"length({_DIGITS}) BETWEEN 9 AND 15"),
}

# A text can match a rule only if it matches the prefilter, which is several times faster to check.
_RULE_PREFILTERS = {
    "email": "@",
    "ip": r"\d\.\d",
    "card": r"\d[\d -]{12}",
    "phone": r"\+\d",
}

_AT = r"(?: ?[\[({<](?:at|@)[\])}>] ?| at | ?@ ?|%40)"
_DOT = r"(?: ?[\[({<](?:dot|\.)[\])}>] ?| dot |\.)"
_LABEL = r"[\w-]{1,63}+"
_QUOTES = r"\x22\x27"
_PEM_KEY_LABEL = "[A-Z ]{0,24}PRIVATE KEY-----"

# Prefixes of JWTs, PEM keys and access keys for widely used services.
_KEY_PREFIXES = "eyJ|-----BEGIN|A[KS]IA|AIza|gh[opsu]_|glpat-|[rs]k[-_]|xox[abp]-"

# Entries are (kind, prefilter, pattern). They favour recall, and their matches may overlap.
_CANDIDATE_PATTERNS = (
    (
        "email",
        r"[@%aA](?:(?<=@)|40|[tT][ \])}>](?<=[ \[({<]...))",
        rf"(?i)(?<![\w.+-])[\w.+-]{{1,64}}+{_AT}{_LABEL}(?:{_DOT}{_LABEL}){{1,6}}",
    ),
    ("ip", rf"(?i)\d{_DOT}\d", rf"(?i)(?<!\d)\d{{1,3}}(?:{_DOT}\d{{1,3}}){{3}}(?!\d)"),
    ("ip", r":\w*+:", r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}(?![\w:])"),
    (
        "card",
        r"\d[\d ./_-]{14}",
        r"(?<!\d)\d{4}(?:(?:[ ./_-]{0,3}\d{4}){3}|[ ./_-]?\d{6}[ ./_-]?\d{5})(?!\d)",
    ),
    ("card", r"\d\d{12}", r"(?<!\d)\d{13,19}(?!\d)"),
    ("phone", r"\d[\d ()./-]{6}", r"(?<![\w+(])[+(]{0,2}\d[\d ()./-]{5,18}\d(?!\w)"),
    (
        "phone",
        r"\d[ .-]\d{4}",
        r"(?<!\w)(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)",
    ),
    (
        "secret",
        r"\d(?:[\w+/-]{10}|(?<=[\w+/-]{11}))",
        r"(?<![\w+/-])(?=[A-Za-z_+/-]*+\d)[\w+/-]{20,}+={0,2}",
    ),
    ("secret", "eyJ", r"eyJ(?<![\w-]...)[\w-]++\.[\w-]++\.[\w-]++"),
    (
        "secret",
        "-----BEGIN ",
        rf"-----BEGIN {_PEM_KEY_LABEL}[^-]++-----END {_PEM_KEY_LABEL}",
    ),
    (
        "secret",
        rf"[=:{_QUOTES}] ?[^\s=:{_QUOTES}\d]*+\d",
        rf"(?<=[=:{_QUOTES}]|[=:] )(?=[^\s=:{_QUOTES}\d]*+\d)[^\s=:,;{_QUOTES}]{{6,}}+",
    ),
)

# Context keywords that indicate each PII kind or a non-PII number, in four languages.
CONTEXT_KEYWORDS = {
    "email": (
        "email",
        "e-mail",
        "mail",
        "contact",
        "write to",
        "courriel",
        "correo",
        "kontakt",
    ),
    "ip": (
        "ip",
        "host",
        "server",
        "client",
        "address",
        "adresse",
        "serveur",
        "servidor",
    ),
    "card": (
        "card",
        "visa",
        "mastercard",
        "amex",
        "payment",
        "carte",
        "tarjeta",
        "kreditkarte",
    ),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "secret": (
        *("token", "key", "apikey", "secret", "bearer", "password", "passwd", "pwd"),
        *("passwort", "mot de passe", "contraseña"),
    ),
}
NON_PII_KEYWORDS = (
    *(
        "order",
        "invoice",
        "isbn",
        "version",
        "release",
        "serial",
        "id",
        "total",
        "section",
    ),
    *("tracking", "ref", "rechnung", "commande", "pedido"),
    *("commit", "checksum", "digest", "sha"),
)


def has_context_keyword(words: Iterable[str], context: str = "hit.before") -> str:
    """Return a SQL predicate that checks ``context`` for a whole-word match of any of ``words``."""
    return rf"lower({context}) RLIKE r'(?<!\pL)(?:{'|'.join(words)})(?!\pL)'"


# SQL expressions over a candidate's ``hit`` and ``kind``, each cast to an integer feature.
FEATURES = (
    *(f"kind = '{kind}'" for kind in KINDS),
    "length(hit.value)",
    f"length({_DIGITS})",
    f"ascii({_DIGITS})",
    r"regexp_count(hit.value, r'\d+')",
    r"length(regexp_extract(hit.value, r'\w+', 0))",
    r"length(regexp_extract(hit.value, r'(?<!\w)\w++$', 0))",
    *(f"regexp_count(hit.value, '[{char}]')" for char in " .:/+-"),
    r"hit.value RLIKE r'[\[({<]'",
    "hit.value RLIKE '@|%40|::'",
    r"hit.value RLIKE r'(?i)\bdot\b'",
    r"hit.value RLIKE r'(?i)\W(?:com|org|net|edu|gov|info|io|de|fr|es|uk)$'",
    r"hit.value RLIKE r'\b(?:19|20)\d\d\b'",
    r"hit.value RLIKE r'^(?:1-)?\(?\d{3}\W{1,2}\d{3}\W\d{4}$'",
    passes_luhn(_DIGITS),
    _OCTETS_VALID,
    "regexp_count(hit.value, '[a-z][A-Z]')",
    r"hit.value RLIKE r'^\p{XDigit}++$'",
    f"hit.value RLIKE '^(?:{_KEY_PREFIXES})'",
    rf"hit.before RLIKE r'[=:] ?[{_QUOTES}]?$'",
    f"CASE kind {' '.join(f'WHEN {kind!r} THEN {has_context_keyword(CONTEXT_KEYWORDS[kind])}' for kind in KINDS)} END",
    has_context_keyword(NON_PII_KEYWORDS),
    r"hit.before RLIKE r'(?:\d[ .,-]?|[\w$€£#=/])$'",
    r"hit.after RLIKE r'^(?:[ .,:-]?\d|\w| ?[%€])'",
)


def strict_spans(text: str) -> str:
    """Return SQL for each strict rule's leftmost, non-overlapping matches that pass validation."""
    valid_matches = [
        (
            kind,
            f"filter({matches(text, pattern, _RULE_PREFILTERS[kind])}, hit -> {predicate})",
        )
        for kind, (pattern, predicate) in _RULES.items()
    ]
    return _concat_matches(
        text,
        valid_matches,
        "named_struct('start', hit.start, 'stop', hit.stop, 'kind', {})",
    )


def candidates(text: str) -> str:
    """Return SQL for all candidate spans, with ``start``, ``stop``, ``kind`` and ``features``."""
    matches_by_kind = [
        (kind, matches(text, pattern, prefilter))
        for kind, prefilter, pattern in _CANDIDATE_PATTERNS
    ]
    features = ", ".join(f"int({feature})" for feature in FEATURES)
    span = f"""named_struct(
        'start', hit.start, 'stop', hit.stop, 'kind', kind, 'features', array({features}))"""
    candidate = let("hit", "proposal.hit", let("kind", "proposal.kind", span))
    all_matches = _concat_matches(
        text, matches_by_kind, "named_struct('hit', hit, 'kind', {})"
    )
    return f"transform({all_matches}, proposal -> {candidate})"


def _concat_matches(
    text: str, matches_by_kind: list[tuple[str, str]], struct_template: str
) -> str:
    """Concatenate all match arrays. Text with no digit, : or = is only searched for emails."""

    def concat_kinds(kinds: tuple[str, ...]) -> str:
        arrays = (
            f"transform({match_array}, hit -> {struct_template.format(repr(kind))})"
            for kind, match_array in matches_by_kind
            if kind in kinds
        )
        return f"concat({', '.join(arrays)})"

    non_email_matches = (
        f"if({text} RLIKE '[0-9:=]', {concat_kinds(KINDS[1:])}, array())"
    )
    return f"concat({concat_kinds(KINDS[:1])}, {non_email_matches})"
