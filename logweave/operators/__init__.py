"""Table operators: joins, grouping, ranking, windows, sampling and partition tools.

Each operator is a ``DataFrame -> DataFrame`` function over column
expressions; none collects rows to the driver except the bounded size probes
in ``joins``.
"""
