"""Rule actions and rule-evaluation payloads.

Action types are read by pattern from the stored JSON text, not by a JSON
parser: only compact ``"type":"VALUE"`` pairs with VALUE made of A-Z and _
count, at any nesting depth.  Payloads are parsed with ``from_json`` and the
declared payload schema; ``errMessage`` is JSON inside JSON and is parsed a
second time for its top-level ``hit`` and ``ruleId``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from alertscope import config as C
from alertscope.sources.schemas import ERR_MESSAGE, RULE_PAYLOAD, RULE_RESULT

#: Characters that may stand around a JSON value.
JSON_SPACE = " \t\n\r"


def action_types(actions: Column) -> Column:
    """Distinct action types in order of first occurrence; empty when none."""
    found = F.regexp_extract_all(actions, F.lit(C.ACTION_TYPE_PATTERN), 1)
    return F.coalesce(F.array_distinct(found), F.array().cast("array<string>"))


def listed_rules(rule_ids: Column) -> Column:
    """The distinct rule ids of a comma-separated list, without surrounding spaces and empty parts."""
    return F.array_distinct(F.filter(F.transform(F.split(rule_ids, ","), lambda rule: F.trim(rule)), lambda rule: rule != ""))


def is_verification_action_set(types: Column) -> Column:
    """Accepts, has at least one other action, and never asks for three factors."""
    return (F.array_contains(types, C.ACCEPT_ACTION)
            & (F.size(types) > 1)
            & ~F.array_contains(types, C.THREE_FACTOR_ACTION))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def json_object(text: Column, schema: str) -> Column:
    """The single JSON object that makes up the whole text, else NULL.

    Inside brackets the parser cannot stop early, so text after the object makes
    the whole unreadable or gives a second element.
    """
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{schema}>", {"allowSingleQuotes": "false"})
    opens = F.ltrim(text, F.lit(JSON_SPACE)).startswith("{")
    return _once(parsed, lambda found: F.when((F.size(found) == 1) & opens, F.get(found, F.lit(0))))


def parse_payload(payload: Column) -> Column:
    """transactionId and the elements of results as text; NULL when the payload is NULL or malformed."""
    return json_object(payload, RULE_PAYLOAD)


def parse_result(element: Column) -> Column:
    """One element of results; NULL fields when it is not an object."""
    return json_object(element, RULE_RESULT)


def parse_err_message(err_message: Column) -> Column:
    """Struct of errMessage's top-level hit and ruleId, both as text."""
    return json_object(err_message, ERR_MESSAGE)


def hit_flag(err: Column) -> Column:
    """JSON true or the string "true" is a hit; anything else is not."""
    return F.coalesce(err.getField("hit") == F.lit("true"), F.lit(False))


def may_have_hit(payload: Column) -> Column:
    """Whether a payload could hold a hit at all, from its text alone: the word true, or an escaped character."""
    return payload.contains("true") | payload.contains("\\u")


def result_rows(payload: Column) -> Column:
    """The elements of ``results`` as an array of typed structs; NULL when there are none.

    Everything is parsed inside this one expression.  Exploding its value keeps
    later filters from parsing the text again.
    """
    def row(transaction: Column, element: Column, position: Column) -> Column:
        return _once(parse_result(element), lambda r: _once(parse_err_message(r["errMessage"]), lambda err: F.struct(
            transaction.alias("transaction_id"), position.cast("int").alias("position"), r["ruleId"].alias("outer_rule_id"),
            r["ruleName"].alias("rule_name"), r["errMessage"].alias("err_message"), err["ruleId"].alias("hit_rule_id"),
            hit_flag(err).alias("is_hit"))))

    return _once(parse_payload(payload), lambda p: F.transform(p["results"], lambda e, i: row(p["transactionId"], e, i)))
