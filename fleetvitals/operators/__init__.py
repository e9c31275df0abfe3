"""Analytics as DataFrame-to-DataFrame transformations. No operator writes a table.

In all operators, ``month=None`` selects the table's latest month. ``devices`` defaults to phone,
desktop and tablet, which excludes rows with a null device.
"""
