"""A lexer for assignments in source and configuration files, with constant propagation.

Supported assignment forms:

- ``name = value``, also with ``:``, ``:=``, ``=>`` or ``+=``, a type annotation or a subscript, and ``a, b = x, y``;
- ``<name>value</name>``, ``ENV name value``, ``#define name value`` and ``--name value``;
- calls such as ``setName(value)`` and ``put("name", value)``;
- a ``name`` or ``key`` entry followed by a ``value`` entry, as in lists of environment variables.

A value is a quoted, bare or block literal, a previously assigned name, or a concatenation or interpolation of
those. It may start on the next line, and a fallback after ``or``, ``||`` or ``??`` is another value for the same name.

Lexing restarts at each target, so code embedded in prose is found and an unbalanced quote doesn't affect later matches.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

# Matches every text that contains an assignment, so it can be used as a vectorized prefilter.
ASSIGNMENT_PREFILTER = (
    r"""[:=>]|--|ENV|#define|\([ \t\r\n]*["']|(?:[Ss]et|[Ww]ith)[A-Z_]\w*\("""
)

_NAME = r"[A-Za-z_][\w.-]*+"
_TARGET = re.compile(
    rf"""
      ^ [ \t]*+ (?P<unpacked> {_NAME} (?: ,[ ]?{_NAME} )++ ) [ ] :?= [ ]
    | (?<![\w.-]) -{{0,2}} (?P<assigned>{_NAME}) ["']? (?: \] | \[\d*+\] )?
      (?: :[ \t]*+ &?(?i:str|string|bytes|final|optional) [\w\[\]?]*+ (?=[ \t]*+=) | [ ]string (?=[ ]=) )?
      [ \t]*+ (?: (?P<appended>[+.]=) | := | => | =(?!=) | :(?![:/]) ) [ \t]*+
    | < (?P<element>{_NAME}) > [ \t]*+
    | (?: \bENV[ \t]++ | \#define[ \t]++ | (?<![\w.-])-- ) (?P<declared>{_NAME}) [ \t]++ (?![=:-])
    | \b (?P<setter> (?:[Ss]et|[Ww]ith) [A-Z_]\w*+ ) \( \s*+ (?! ["']?{_NAME}["']? [ ]?[,=:] )
    | (?<=\() [ \t\r\n]*+ ["'] (?P<keyed>{_NAME}) ["'] , \s*+ (?! {_NAME} [ ]?[=:] )
    """,
    re.VERBOSE | re.ASCII | re.MULTILINE,
)
_TARGET_KINDS = "unpacked", "assigned", "element", "declared", "setter", "keyed"
# A line with its own key is not part of a block literal.
_BLOCK_LINE = r"(?: [^:\r\n] | :(?!\s) )++ (?![^\r\n])"
_TERM = re.compile(
    rf"""
      [rbuf]{{0,2}} (?P<fence>"{{3}}|'{{3}}) (?P<fenced> (?s:.*?) ) (?P=fence)
    | [rbuf]{{0,2}} (?P<quote>["'`]) (?P<quoted> (?: \\. | (?!(?P=quote))[^\\\n] )*+ ) (?P=quote)
    | (?<=:[ ]) [|>][+-]? (?P<margin> \r?\n[ ]++ ) (?P<block> {_BLOCK_LINE} (?: (?P=margin) {_BLOCK_LINE} )*+ )
    | (?P<bare> (?: \$\{{\w++\}} | [^\s"'`,;&<>()\[\]{{}}] )++ ) (?P<called>[(\[])?
    """,
    re.VERBOSE | re.ASCII,
)
_VALUE_PREFIX = re.compile(
    r"""
      (?P<grouped> \( \s*+ (?=[rbuf]{0,2}["']) )
    | \\ \r?\n [ \t]*+
    | \r?\n [ \t]++ (?= ["'] [^"'\n]++ ["'] [ \t\r]*+ (?:[;,+]|$) )
    |
    """,
    re.VERBOSE | re.ASCII | re.MULTILINE,
)
_CONCATENATION = re.compile(
    r"""[ \t]*+(?:\\\r?\n[ \t]*+)?(?:(?:\+|\.{1,2}(?=[ \t$"']))\s*+|(?=["']))"""
)
_GROUPED_CONCATENATION = re.compile(r"""\s*+(?:\+\s*+|(?=[rbuf]{0,2}["']))""")
_NEXT_ITEM = re.compile(r",[ \t]*+")
# The value before a fallback may be a lookup, whose single argument is skipped.
_FALLBACK = re.compile(
    r"""(?:["'\w.-]*+[)\]])?[ \t]++(?:or|\|\||\?\?|\?:)[ \t]++(?=["'`])""", re.ASCII
)
_URL_PASSWORD = re.compile(r"""://[^\s/?#@"':]*+:([^\s/?#@"']++)@""")
_VARIABLE = re.compile(
    r"\$\{(\w++)\}|\$([A-Za-z_]\w*+)|\{\{?[ ]?(\w++)[ ]?\}\}?", re.ASCII
)
_MAX_TRACKED_LENGTH = 1 << 30


@dataclass(frozen=True, eq=False)
class Constant:
    """A statically known value: either a ``literal`` at offset ``start``, or the concatenation of ``parts``.

    Concatenations are never materialized, because a few lines of input can grow their length exponentially.
    """

    length: int
    alphabet: frozenset[str]
    quoted: bool
    literal: str = ""
    start: int = 0
    parts: tuple["Constant", ...] = ()


class _Expression(NamedTuple):
    """A parsed expression with its ``value`` (``None`` if not constant) and ``end`` offset.

    Scanning continues at ``resume``, which may precede ``end`` because quoted strings can contain more assignments.
    """

    value: Constant | None
    end: int
    resume: int


def find_assignments(text: str) -> Iterator[tuple[str, Constant]]:
    """Yield ``(name, constant)`` for each assignment in source order, followed by each URL's ``password``.

    A name resolves to its latest constant; assigning a non-constant, such as a call result, clears the binding.
    """
    pending_key = ""
    for name, value in _parse_statements(text):
        yield pending_key if pending_key and name.lower() == "value" else name, value
        pending_key = (
            value.literal
            if name.lower() in ("name", "key") and re.fullmatch(_NAME, value.literal)
            else ""
        )
    for url_match in _URL_PASSWORD.finditer(text):
        yield "password", _make_literal(text, *url_match.span(1), quoted=False)


def _parse_statements(text: str) -> Iterator[tuple[str, Constant]]:
    bindings: dict[str, Constant] = {}
    position = 0
    while target := _TARGET.search(text, position):
        kind = next(kind for kind in _TARGET_KINDS if target[kind])
        names = _NEXT_ITEM.split(target[kind])
        exprs = list(
            _parse_expressions(
                text,
                target.end(),
                _NEXT_ITEM if kind == "unpacked" else _FALLBACK,
                bindings,
            )
        )
        position = exprs[-1].resume
        for name, (value, *_) in zip(
            names if len(names) == len(exprs) else names[-1:] * len(exprs), exprs
        ):
            if kind not in ("setter", "keyed"):
                value = _bind(bindings, name, value, appended=bool(target["appended"]))
            if value and kind == "keyed":
                # Two string arguments are just as likely to be two names, so treat the value as unquoted.
                yield name, Constant(
                    value.length, value.alphabet, quoted=False, parts=(value,)
                )
            elif value:
                yield name, value


def _bind(
    bindings: dict[str, Constant], name: str, value: Constant | None, appended: bool
) -> Constant | None:
    """Assign or append to a name, and return its new value."""
    previous = bindings.pop(name, None)
    if value:
        bindings[name] = (
            _concat_constants([previous, value]) if appended and previous else value
        )
    return bindings.get(name)


def _parse_expressions(
    text: str, start: int, separator: re.Pattern, bindings: Mapping[str, Constant]
) -> Iterator[_Expression]:
    yield (expr := _parse_expression(text, start, bindings))
    while separator_match := separator.match(text, expr.end):
        yield (expr := _parse_expression(text, separator_match.end(), bindings))


def _parse_expression(
    text: str, start: int, bindings: Mapping[str, Constant]
) -> _Expression:
    prefix = _VALUE_PREFIX.match(text, start)
    concat_pattern = _GROUPED_CONCATENATION if prefix["grouped"] else _CONCATENATION
    parts = []
    position = end = resume = prefix.end()
    while term := _TERM.match(text, position):
        end = term.end()
        if term["bare"] and not parts:
            resume = end
        if term["called"]:
            return _Expression(None, end, resume)
        parts.append(_evaluate_term(term, bindings))
        concat_match = concat_pattern.match(text, end)
        if not concat_match or term["bare"] and not concat_match[0].strip():
            break
        position = resume = concat_match.end()
    # A comma inside the parentheses makes the expression a tuple.
    is_constant = parts and not (prefix["grouped"] and text.startswith(",", end))
    return _Expression(_concat_constants(parts) if is_constant else None, end, resume)


def _evaluate_term(term: re.Match, bindings: Mapping[str, Constant]) -> Constant:
    if term["bare"] in bindings:
        return bindings[term["bare"]]
    kind = next(
        kind for kind in ("quoted", "fenced", "block", "bare") if term[kind] is not None
    )
    text, quoted = term.string, kind != "bare"
    parts, (position, end) = [], term.span(kind)
    for variable in _VARIABLE.finditer(text, position, end):
        if variable[variable.lastindex] in bindings:
            parts += [
                _make_literal(text, position, variable.start(), quoted),
                bindings[variable[variable.lastindex]],
            ]
            position = variable.end()
    return _concat_constants([*parts, _make_literal(text, position, end, quoted)])


def _make_literal(text: str, start: int, end: int, quoted: bool) -> Constant:
    literal = text[start:end]
    return Constant(len(literal), frozenset(literal), quoted, literal, start)


def _concat_constants(parts: Sequence[Constant]) -> Constant:
    parts = [part for part in parts if part.length] or parts[:1]
    if len(parts) == 1:
        return parts[0]
    length = min(sum(part.length for part in parts), _MAX_TRACKED_LENGTH)
    alphabet = frozenset().union(*(part.alphabet for part in parts))
    return Constant(
        length, alphabet, any(part.quoted for part in parts), parts=tuple(parts)
    )
