"""The service's password strength rules."""

from __future__ import annotations

import operator
import re
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

MIN_LENGTH = 8
# The characters that count as special in a password.
SPECIAL_CHARACTERS = r'!@#$%^&*()_+-=[]{};:"\|,.<>/?'

# A rule passes if its pattern matches anywhere in the password.
RULE_PATTERNS = {
    "long_enough": rf"(?s)\A.{{{MIN_LENGTH}}}",
    "has_digit": r"\p{Nd}",
    "has_lowercase": "[a-z]",
    "has_special": f"[{re.escape(SPECIAL_CHARACTERS)}]",
}


def check_password_rules(password: Column) -> dict[str, Column]:
    """Return a boolean column per rule, keyed by rule name. A null password fails every rule."""
    text = coalesce(password, lit(""))
    return {name: text.rlike(pattern) for name, pattern in RULE_PATTERNS.items()}


def is_strong_password(password: Column) -> Column:
    """Check whether the password passes every rule. Uppercase letters are not required."""
    return reduce(operator.and_, check_password_rules(password).values())
