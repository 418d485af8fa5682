"""DataFrame-to-DataFrame operators.

`lines` always refers to parsed station lines, as returned by `lines.parse_lines` and the sources: one row per month,
with the line key and the `values` array. Operators stay at this grain as long as possible, since a shuffle, sort or
window over lines processes about a thirtieth as many rows as one at daily grain.
"""
