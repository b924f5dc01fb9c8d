"""Parse and evaluate SPDX license expressions, such as `MIT OR (GPL-2.0+ WITH Classpath-exception-2.0)`."""

from __future__ import annotations

import re
from enum import IntEnum
from typing import NamedTuple


class Restrictiveness(IntEnum):
    """License categories, ordered from least to most restrictive.

    UNKNOWN ranks high because its terms could be anything, but below RESTRICTED so it never masks a known restriction.
    """

    PUBLIC_DOMAIN = 0
    PERMISSIVE = 1
    WEAK_COPYLEFT = 2
    COPYLEFT = 3
    UNKNOWN = 4
    RESTRICTED = 5


# License families by restrictiveness. Identifiers are assigned to a family by longest prefix match.
FAMILIES = {
    Restrictiveness.PUBLIC_DOMAIN: ("cc0", "pddl", "public-domain", "unlicense"),
    Restrictiveness.PERMISSIVE: (
        "0bsd",
        "apache",
        "artistic",
        "bsd",
        "bsl",
        "cc-by",
        "isc",
        "mit",
        "psf",
        "wtfpl",
        "zlib",
    ),
    Restrictiveness.WEAK_COPYLEFT: ("cddl", "epl", "lgpl", "mpl", "ofl"),
    Restrictiveness.COPYLEFT: ("agpl", "cc-by-sa", "eupl", "gfdl", "gpl", "odbl"),
    Restrictiveness.RESTRICTED: ("busl", "cc-by-nc", "cc-by-nd", "proprietary", "sspl"),
}
UNKNOWN_FAMILY = "other"
RESTRICTIVENESS_BY_FAMILY = {
    family: terms for terms, families in FAMILIES.items() for family in families
} | {UNKNOWN_FAMILY: Restrictiveness.UNKNOWN}

# Prefixes of SPDX exceptions that allow linking with or embedding a copyleft work.
LINKING_EXCEPTIONS = (
    "autoconf-",
    "bison-",
    "classpath-",
    "font-",
    "gcc-",
    "linux-syscall-note",
    "llvm-",
)

_PRECEDENCE = {"(": 0, "or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[()]|[^\s()]+")
_IDENTIFIER = re.compile(r"[a-z0-9][a-z0-9.:-]*\+?")


class Evaluation(NamedTuple):
    """The license families in an expression and the least restrictive terms that satisfy it."""

    families: frozenset[str]
    terms: Restrictiveness


def get_license_family(identifier: str) -> str:
    identifier = identifier.lower()
    matches = [
        name
        for name in RESTRICTIVENESS_BY_FAMILY
        if identifier.startswith(name) and not identifier[len(name) :][:1].isalpha()
    ]
    return max(matches, key=len, default=UNKNOWN_FAMILY)


def to_postfix(expression: str) -> list[str]:
    """Return lowercase tokens in postfix order using the shunting-yard algorithm. Raises ValueError if malformed."""
    output = []
    operator_stack = []
    expects_operand = True
    for token in _TOKEN.findall(expression.lower()):
        if expects_operand and token == "(":
            operator_stack.append(token)
        elif (
            expects_operand
            and token not in _PRECEDENCE
            and _IDENTIFIER.fullmatch(token)
        ):
            output.append(token)
            expects_operand = False
        elif not expects_operand and token in ("or", "and", "with"):
            while (
                operator_stack and _PRECEDENCE[operator_stack[-1]] >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expects_operand = True
        elif not expects_operand and token == ")":
            while operator_stack and operator_stack[-1] != "(":
                output.append(operator_stack.pop())
            if not operator_stack:
                raise ValueError("A bracket is closed that was not opened.")
            operator_stack.pop()
        else:
            raise ValueError(f"Unexpected {token!r}.")
    if expects_operand or "(" in operator_stack:
        raise ValueError("The expression ends early.")
    return output + operator_stack[::-1]


def evaluate(expression: str) -> Evaluation:
    """Evaluate an SPDX expression to its license families and restrictiveness.

    OR takes the less restrictive terms and AND the more restrictive. WITH a linking exception downgrades copyleft to
    weak copyleft.

    Raises ValueError if the expression is malformed or either operand of WITH is not an identifier.
    """
    stack: list[str | Evaluation] = []
    for token in to_postfix(expression):
        if token not in _PRECEDENCE:
            stack.append(token)
            continue
        right, left = stack.pop(), stack.pop()
        if token == "with":
            stack.append(_apply_exception(left, right))
        else:
            left = _evaluate_operand(left)
            right = _evaluate_operand(right)
            terms = (min if token == "or" else max)(left.terms, right.terms)
            stack.append(Evaluation(left.families | right.families, terms))
    return _evaluate_operand(stack.pop())


def _evaluate_operand(operand: str | Evaluation) -> Evaluation:
    if isinstance(operand, Evaluation):
        return operand
    family = get_license_family(operand)
    return Evaluation(frozenset([family]), RESTRICTIVENESS_BY_FAMILY[family])


def _apply_exception(
    identifier: str | Evaluation, exception: str | Evaluation
) -> Evaluation:
    if not (isinstance(identifier, str) and isinstance(exception, str)):
        raise ValueError(
            "WITH needs a licence on its left and an exception on its right."
        )
    base = _evaluate_operand(identifier)
    weakens_copyleft = base.terms == Restrictiveness.COPYLEFT and exception.startswith(
        LINKING_EXCEPTIONS
    )
    return (
        base._replace(terms=Restrictiveness.WEAK_COPYLEFT) if weakens_copyleft else base
    )
