"""A language-agnostic lexer for assignments in source code and configuration files.

Recognizes `name = value` and its variants in common languages, keys in JSON, YAML, TOML, INI and
environment files, XML elements and C macros. Text is scanned in a single left-to-right pass.
"""

import re
from collections.abc import Container, Iterator
from dataclasses import dataclass, field

_TARGET = re.compile(
    r"""
      \#define [ \t]++ (?P<macro> \w++ ) [ \t]++
    | < (?P<element> [A-Za-z][\w.-]*+ ) > (?P<content> [^<>\n]++ ) (?= </ )
    | (?<! [\w-] ) -{0,2} (?P<name> [A-Za-z_][\w-]*+ ) ["']?+ \]?+ [ \t]*+
      (?: : [ \t]*+ [&A-Za-z][\w.\[\]<>?]{0,40}+ [ \t]++ (?= =[ \t] ) )?    # a declared type
      (?P<operator> := | => | <- | \+= | =(?!=) | :(?![:/]) ) [ \t]*+
    """,
    re.VERBOSE,
)
_TERM = re.compile(
    r'''
    (?: \( \s*+ | [\w.]++ \( ["'] [\w.-]++ ["'] , \s*+ )?    # a bracket, or a setting's default
    (?: [bfruBFRU@$]{0,2} (?:
            """ (?P<block> (?s: .*? ) ) """
          | '{3} (?P<single_block> (?s: .*? ) ) '{3}
          | " (?P<double> (?: [^"\\\n] | \\. )*+ ) "
          | ' (?P<single> (?: [^'\\\n] | \\. )*+ ) '
          | ` (?P<backtick> [^`]*+ ) ` )
      | (?: \$\{? | @ )? (?: [A-Za-z_]\w*+ \. )*+ (?P<variable> [A-Za-z_]\w*+ )
        (?= [\s+,;)}] | $ ) )
    ''',
    re.VERBOSE,
)
_JOIN_OPERATOR = re.compile(
    r"[ \t]*+(?:\+|\|\||\?\?|\.\.?(?=\s)|or\b|\\\n)\s*+|[ \t]++(?=[\"'])"
)
_NEXT_LINE_STRING = re.compile(r"\s++(?=[\"'])")
_REST_OF_LINE = re.compile(
    r"([^\s\"'`(){}\[\],;]{1,4096}+)[ \t]*+(?:\r?$|(?<=\s)#)", re.MULTILINE
)
_IDENTIFIER = re.compile(r"\$\w+|[A-Za-z_.]+")
_INTERPOLATION = re.compile(r"[$#]?\{(\w+)\}|\$(\w+)|%\((\w+)\)s")


@dataclass
class Assignment:
    """An assignment to `name`.

    `literals` holds the spans of its literal values, and `sources` holds the indices of the earlier
    assignments it references.
    """

    name: str
    literals: list[tuple[int, int]] = field(default_factory=list)
    sources: list[int] = field(default_factory=list)


def lex_assignments(text: str) -> list[Assignment]:
    """Return assignments in source order, resolving variables to their latest prior assignment."""
    assignments: list[Assignment] = []
    symbol_table: dict[str, int] = {}
    pos = (
        0 if any(marker in text for marker in ("=", ":", "<", "#define")) else len(text)
    )
    while target := _TARGET.search(text, pos):
        assignment = Assignment(target["name"] or target["element"] or target["macro"])
        terms, pos = _value(text, target, symbol_table)
        for term in [assignment.name, *terms] if target["operator"] == "+=" else terms:
            if isinstance(term, tuple):
                assignment.literals.append(term)
            elif term in symbol_table:
                assignment.sources.append(symbol_table[term])
        symbol_table[assignment.name] = len(assignments)
        assignments.append(assignment)
    return assignments


# A variable name or the (start, end) span of a literal.
_Term = str | tuple[int, int]


def _value(
    text: str, target: re.Match, defined_names: Container[str]
) -> tuple[list[_Term], int]:
    """Parse the value assigned to `target`. Return its terms and the offset to resume scanning."""
    if target["element"]:
        return (
            list(
                _split_interpolated_string(text, *target.span("content"), defined_names)
            ),
            target.end(),
        )
    unquoted = _REST_OF_LINE.match(text, target.end())
    if (
        unquoted
        and unquoted[1] not in defined_names
        and not _IDENTIFIER.fullmatch(unquoted[1])
    ):
        return [unquoted.span(1)], unquoted.end(1)

    terms: list[_Term] = []
    pos = resume_pos = target.end()
    in_parens = text.startswith("(", pos)
    while term := _TERM.match(text, pos):
        if text.startswith(":", term.end()):
            break
        if term["variable"]:
            terms.append(term["variable"])
        else:
            terms += _split_interpolated_string(
                text, *term.span(term.lastgroup), defined_names
            )
            resume_pos = term.end()
        separator = _JOIN_OPERATOR.match(text, term.end())
        if not separator and not (
            in_parens and (separator := _NEXT_LINE_STRING.match(text, resume_pos))
        ):
            break
        pos = separator.end()
    return terms, resume_pos


def _split_interpolated_string(
    text: str, start: int, end: int, defined_names: Container[str]
) -> Iterator[_Term]:
    """Yield a string's literal spans and interpolated variable names in order."""
    for placeholder in _INTERPOLATION.finditer(text, start, end):
        variable = placeholder[placeholder.lastindex]
        # Passwords can contain `$`, so treat `$name` as a variable only if it is defined.
        if placeholder[2] and variable not in defined_names:
            continue
        if start < placeholder.start():
            yield start, placeholder.start()
        yield variable
        start = placeholder.end()
    if start < end:
        yield start, end
