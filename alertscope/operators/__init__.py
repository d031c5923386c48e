"""Reusable DataFrame operators.  Where Spark already has a one-liner the
plans call it directly; these cover the patterns that recur or need care."""
