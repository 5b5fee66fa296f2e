"""DataFrame-to-DataFrame transformations.

The data can be heavily skewed: a single subject, device, day or record may account for a third of all
rows. Operators therefore pre-aggregate before shuffling, and only use windows or collected lists on groups
whose size has been checked or is bounded by the calendar, the time of day or the sensor's value range.

Most operators are lazy. Those that count or materialize an intermediate result trigger Spark jobs when called.
"""
