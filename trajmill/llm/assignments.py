"""A lexer for assignments in source code and configuration files, with constant propagation.

The lexer is language-agnostic. It alternates between two modes: scanning for an assignment target and its
operator, and parsing the operands of the value. Comments and quoted strings are scanned too, since
commented-out settings and connection strings can also contain secrets.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

_TARGET = re.compile(
    r"""
      \b(?:key|name)=["']([\w.:-]++)["'][ \t]++value=           # <add key="name" value=
    | \bname:[ \t]*+["']?([\w.-]++)["']?\s++value:[ \t]*+        # name: NAME, and below it value:
    | <(?P<element>[\w.:-]++)>(?=[^<>\n]++</)                    # <name>
    | ^[ \t]*+(?:\#define|ENV|setenv)[ \t]++(\w++)[ \t]++(?!=)   # #define NAME
    | ^[ \t]*+([\w.]++(?:,[ \t]*+[\w.]++)++)[ \t]++:?=[ \t]++    # one, other =
    | \(["']([\w.-]++)["'],[ \t]*+                               # set("name",
    | \b(?:set|with)(\w++)(?=\((?:"[^"\n]*+"|'[^'\n]*+'|[\w.]++)\))  # setName(
    | (?<![\w-])--([a-z][\w-]*+)[ \t]++(?![-=])                  # --name
    | (?<![\w.-])-{0,2}([A-Za-z_][\w.-]*+)["']?\]?               # name, "name", env["name"]
      (?:(?::[ \t]*+&?[\w.\[\]<>?]++|[ \t]++string|\[\d*+\])(?=[ \t]++=[ \t]))?  # its type
      [ \t]*+(?:(?P<append>[+.]=)|:=|=>|<-|=(?!=)|:(?!:|//))[ \t]*+
    """,
    re.VERBOSE | re.MULTILINE | re.ASCII,
)
_OPERAND = re.compile(
    r"""
      [rbufRBUF@$]{0,2}
      (?:"{3}((?s:.*?))"{3} | '{3}((?s:.*?))'{3} | "((?:[^"\\\n]|\\.)*+)" | '((?:[^'\\\n]|\\.)*+)' | `([^`]*+)`)
    | (?:new\ )?(?P<bare>(?:\$\{[^\s{}]++\}|\$\(\w++\)|(?![?&]\w++=)[^\s"'`,;()\[\]{}<>])++)
      (?P<call>\[["'](?P<key>[\w.-]++)["']\] | \((?P<arguments>(?:"[^"\n]*+"|'[^'\n]*+'|[^()"'\n])*+)\) | [(\[])?
    """,
    re.VERBOSE | re.ASCII,
)
_CHAINED_TARGET = re.compile(r"[A-Za-z_][\w.]*+[ \t]++=[ \t]", re.ASCII)
_ANCHOR = re.compile(r"&([\w-]++)[ \t]++", re.ASCII)
_BLOCK_SCALAR = re.compile(
    r"[|>][+-]?[ \t]*+\r?\n([ \t]++)(?P<lines>[^\r\n]++(?:\r?\n\1[^\r\n]++)*+)"
)
_EXPRESSION_START = re.compile(
    r"""(?:(?P<parenthesis>\()\s*+|\s++(?=["'][^\s"']++["'](?!:)))?"""
)
_CONCAT_OPERATOR = re.compile(
    r"""[ \t]*+(?:\+|\.\.?(?=[ \t"'$]))\s*+|(?<=["'])(?:[ \t]*+\\\r?\n)?[ \t]*+(?=["'])"""
)
_STRING_CONTINUATION = re.compile(r"""\s*+(?=["'])""")
_FALLBACK_OPERATOR = re.compile(r"""[ \t]*+(?:\|\||\?\?|\?:|or\b)[ \t]*+(?=["'])""")
_COMMA = re.compile(r"[ \t]*+,[ \t]*+(?:default=)?")
_URL_PASSWORD = re.compile(r"://[^\s:/@]*+:([^\s/@]++)@")
_INTERPOLATION = re.compile(
    r"""
      \$\{([\w.-]++)(?::[-=]?(?P<default>[^\s{}]*+))?\} | \$\((\w++)\) | %\((\w++)\)s | \{([A-Za-z_][\w.]*+)\}
    | \$(?P<after_dollar>[A-Za-z_]\w*+) | %(?P<in_percents>[A-Za-z_]\w*+)%
    """,
    re.VERBOSE | re.ASCII,
)
_QUALIFIER_PREFIX = re.compile(r"^(?:self|this|cls|[A-Z]\w*+)(?:\.|::)", re.ASCII)

# Functions and methods that only change a secret's representation, and lookups whose second argument is a default.
CONVERSION_FUNCTIONS = frozenset(
    "atob b64decode bytes from secret secretstr some str string".split()
)
CONVERSION_METHODS = frozenset(
    "decode encode getbytes strip to_owned to_string tochararray trim".split()
)
LOOKUP_FUNCTIONS = frozenset(
    "config env fetch get getenv getordefault getproperty".split()
)

# Cap on a constant's length, which grows exponentially under repeated self-concatenation.
_LENGTH_LIMIT = 1 << 40


@dataclass(frozen=True, eq=False)
class Constant:
    """A literal with its ``span`` in the text, or a concatenation of ``parts``; ``is_bare`` if entirely unquoted.

    Concatenations are summarised rather than materialized, so a chain of them takes linear time.
    """

    length: int
    alphabet: frozenset[str]
    span: tuple[int, int] | None = None
    parts: tuple["Constant", ...] = ()
    is_bare: bool = False

    @classmethod
    def joined(cls, parts: list["Constant"]) -> "Constant":
        """Return the concatenation of ``parts``."""
        parts = [part for part in parts if part.length]
        if len(parts) == 1:
            return parts[0]
        length = min(sum(part.length for part in parts), _LENGTH_LIMIT)
        alphabet = frozenset().union(*(part.alphabet for part in parts))
        return cls(
            length,
            alphabet,
            parts=tuple(parts),
            is_bare=all(part.is_bare for part in parts),
        )


@dataclass(frozen=True)
class Assignment:
    """An assignment of a constant ``value`` to ``name``; ``place`` is the expression's offset range in the text."""

    name: str
    value: Constant
    place: range


def find_constant_assignments(text: str) -> Iterator[Assignment]:
    """Yield assignments whose values resolve to constants. A URL password counts as an assignment to ``password``.

    A name resolves to its most recently assigned constant until it is reassigned, e.g. to the result of an unknown
    call. Configuration files may reference ``${name}`` before its definition; such forward references trigger a
    second pass.
    """
    lexer = _Lexer(text, {})
    yield from lexer.assignments()
    if forward_refs := {
        name: lexer.constants[name] for name in lexer.undefined & lexer.constants.keys()
    }:
        yield from _Lexer(text, forward_refs).assignments()


class _Expression(NamedTuple):
    """A parsed expression: its ``value`` if known, its ``end`` offset, and the offset to ``resume`` scanning from."""

    value: Constant | None
    end: int
    resume: int


class _Lexer:
    """A single pass over a text, tracking ``constants`` (None if unknown) and names that were ``undefined`` at use."""

    def __init__(self, text: str, forward_refs: Mapping[str, Constant | None]) -> None:
        self.text = text
        self.constants: dict[str, Constant | None] = {}
        self.undefined: set[str] = set()
        self._defined_below = forward_refs
        self._indented_end = 0

    def assignments(self) -> Iterator[Assignment]:
        text, position, chained_names = self.text, 0, []
        while target := _TARGET.search(text, position):
            names = next(filter(None, target.groups())).replace(",", " ").split()
            position = target.end()
            if "=" in target[0] and _CHAINED_TARGET.match(text, position):
                chained_names.append(names[-1])
                continue
            if anchor := _ANCHOR.match(text, position):
                chained_names = [*chained_names, f"*{anchor[1]}"]
                position = anchor.end()
            start = position
            for name, (value, end, position) in zip(
                names, self._values(target, start, len(names))
            ):
                if value and target["append"] and self.constants.get(name):
                    value = Constant.joined([self.constants[name], value])
                for target_name in [*chained_names, name]:
                    self.constants[target_name] = value
                    if value:
                        yield Assignment(target_name, value, range(start, end))
                chained_names = []
        for url in _URL_PASSWORD.finditer(text):
            if value := self._interpolated(*url.span(1)):
                yield Assignment("password", value, range(*url.span(1)))

    def _values(self, target: re.Match, start: int, n_names: int) -> list[_Expression]:
        """Parse one expression for each name in the assignment target."""
        if target["element"]:
            end = self.text.index("<", start)
            return [_Expression(self._interpolated(start, end), end, start)]
        # Nested block scalars are not parsed again, which keeps the running time linear.
        if start >= self._indented_end and (
            block := _BLOCK_SCALAR.match(self.text, start)
        ):
            self._indented_end = block.end()
            return [
                _Expression(
                    self._interpolated(*block.span("lines")), block.end(), start
                )
            ]
        values = [self._expression(start)]
        while len(values) < n_names:
            comma = _COMMA.match(self.text, values[-1].end)
            values.append(
                self._expression(comma.end())
                if comma
                else values[-1]._replace(value=None)
            )
        return values

    def _expression(self, start: int) -> _Expression:
        """Parse a concatenation, using its quoted fallback if the value is unknown, as in ``env.NAME || "text"``."""
        expr = self._concatenation(start)
        if (not expr.value or expr.value.is_bare) and (
            fallback := _FALLBACK_OPERATOR.match(self.text, expr.end)
        ):
            return self._concatenation(fallback.end())._replace(resume=expr.resume)
        return expr

    def _concatenation(self, start: int) -> _Expression:
        text = self.text
        opening = _EXPRESSION_START.match(self.text, start)
        operands, separator = [], opening
        while separator and (operand := _OPERAND.match(text, separator.end())):
            operands.append(operand)
            separator = _CONCAT_OPERATOR.match(text, operand.end())
            separator = (
                separator
                or opening["parenthesis"]
                and _STRING_CONTINUATION.match(text, operand.end())
            )
        if not operands:
            return _Expression(None, start, start)
        parts = [self._evaluate(operand) for operand in operands]
        end = operands[-1].end()
        value = None if None in parts else Constant.joined(parts)
        # Rescan single string literals and call arguments, since they may contain nested assignments.
        resume = end - 1 if operands[0]["bare"] or len(operands) > 1 else start
        resume = next(
            (operand.start("call") for operand in operands if operand["call"]), resume
        )
        # Inside parentheses, an unresolved unquoted word is a variable rather than a literal.
        return _Expression(
            None if value and value.is_bare and opening["parenthesis"] else value,
            end,
            resume,
        )

    def _evaluate(self, operand: re.Match) -> Constant | None:
        if operand["key"]:
            return self.constants.get(operand["key"])
        if operand["call"]:
            return None if operand["arguments"] is None else self._result(operand)
        if operand["bare"]:
            resolved = [self._named(name) for name in operand["bare"].split("+")]
            if None not in resolved:
                return Constant.joined(resolved)
            if operand["bare"] in self.constants:
                return None
        return self._interpolated(
            *operand.span(operand.lastindex), is_bare=bool(operand["bare"])
        )

    def _result(self, call: re.Match) -> Constant | None:
        """Resolve a call to a constant: the input of a conversion, or the default value of a lookup."""
        receiver, _, function = call["bare"].replace("::", ".").rpartition(".")
        if (function := function.lower()) in CONVERSION_METHODS:
            return self._named(receiver)
        start, stop = call.span("arguments")
        argument = _OPERAND.match(self.text, start, stop)
        if function in LOOKUP_FUNCTIONS:
            comma = argument and _COMMA.match(self.text, argument.end(), stop)
            argument = comma and _OPERAND.match(self.text, comma.end(), stop)
        if (
            not argument
            or argument["call"]
            or function not in LOOKUP_FUNCTIONS | CONVERSION_FUNCTIONS
        ):
            return None
        return (
            self._named(argument["bare"])
            if argument["bare"]
            else self._evaluate(argument)
        )

    def _named(self, name: str) -> Constant | None:
        return self.constants.get(name) or self.constants.get(
            _QUALIFIER_PREFIX.sub("", name)
        )

    def _interpolated(
        self, start: int, stop: int, is_bare: bool = False
    ) -> Constant | None:
        """Interpolate known variables into ``text[start:stop]``; return None if a required variable is unresolved."""
        parts, full_span = [], (start, stop)
        for variable in _INTERPOLATION.finditer(self.text, start, stop):
            name = next(filter(None, variable.groups()))
            resolved = self._named(name)
            if not resolved and variable[0].startswith("${"):
                self.undefined.add(name)
                default = variable["default"] and self._literal(
                    *variable.span("default")
                )
                resolved = self._defined_below.get(name) or default
            if resolved:
                parts += [self._literal(start, variable.start(), is_bare), resolved]
                start = variable.end()
            elif (
                variable.lastgroup not in ("after_dollar", "in_percents")
                or variable.span() == full_span
            ):
                # An unresolved variable counts as literal text only if it is $name or %name% within a longer string.
                return None
        return Constant.joined([*parts, self._literal(start, stop, is_bare)])

    def _literal(self, start: int, stop: int, is_bare: bool = False) -> Constant:
        return Constant(
            stop - start,
            frozenset(self.text[start:stop]),
            (start, stop),
            is_bare=is_bare,
        )
