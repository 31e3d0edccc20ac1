"""Line and value patterns (Java regex syntax, as used by Spark's regex functions).

``(?s)`` lets ``.`` cross the newlines that multi-line crash reports carry, so
"up to the line's last ]" means the last bracket of the whole stored line.
"""

# Measurement entry: date, time, [level], origin, <MEASUREMENT-n>, <STEP-m>, [payload]
# with the payload running to the line's last ']' and any text allowed after it.
# Groups: 1 date, 2 time, 3 level, 4 origin, 5 tick, 6 step, 7 payload.
MEASUREMENT_HEAD = (
    r"(?s)^(\S+)\s+(\S+)\s+\[([^\]\s]*)\]\s+(\S+)\s+"
    r"<MEASUREMENT-(\d+)>\s+<STEP-(\d+)>\s+"
)
MEASUREMENT_LINE = MEASUREMENT_HEAD + r"\[(.+)\]"

# Population monitor entry: date, time with milliseconds, [level], <a.b.c>, [payload];
# the payload directly follows the process id and may be empty.
# Groups: 1 hours, 2 minutes, 3 seconds, 4 population (b), 5 payload.
POPULATION_LINE = (
    r"(?s)^\d{4}-\d{2}-\d{2}\s+(\d{2}):(\d{2}):(\d{2})\.\d{3}\s+\[\w+\]\s+"
    r"<\d+\.(\d+)\.\d+>\s+\[(.*)\]"
)

# A log clock at the very start of a line: 'YYYY-MM-DD HH:MM:SS.mmm'.
CLOCK_PREFIX = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3})"

# A clock followed by white space and a bracketed word: the line's log level.
LEVEL_PREFIX = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}\s+\[(\w+)\]"

# {name,number} pair of a measurement payload: the number holds only digits, '-' and '.'.
METRIC_PAIR = r"\{(\w+),([-.0-9]+)\}"

# A {name,number} pair whose number is not a valid decimal (such as 1-2 or 1.2.3).
BAD_METRIC_PAIR = r"\{\w+,(?!-?(?:\d+\.?\d*|\.\d+)\})[-.0-9]+\}"


def pair_value(name: str, number: str = "[-.0-9]+") -> str:
    """Pattern whose group 1 is the number of a ``{name,number}`` pair."""
    return r"\{" + quote(name) + "," + "(" + number + r")\}"


def entry_with(name: str) -> str:
    """Pattern of a measurement entry whose payload holds a pair of that name."""
    return MEASUREMENT_HEAD + r"\[.*?" + pair_value(name) + r".*\]"


def quote(text: str) -> str:
    """``text`` as a regex matching itself literally."""
    return "".join(ch if (ch.isalnum() or ch == "_") else "\\" + ch for ch in text)


# {name,digits} pair of a population payload: unsigned integers only.
COUNTER_PAIR = r"\{(\w+),([0-9]+)\}"

# Metric-file fields: an integer timestamp (optional sign) and a decimal,
# exponent, nan or inf value; white space around a field is ignored.
INTEGER_FIELD = r"^\s*[+-]?\d+\s*$"
NUMBER_FIELD = (
    r"^\s*[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*$"
)
SIGNED_NAN = r"^\s*[+-](?i:nan)\s*$"

# Marker of an Erlang crash report inside a console line.
CRASH_MARKER = "CRASH REPORT"
