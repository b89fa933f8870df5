"""Spark settings recommended for running cellpulse jobs.

Parsing, validating and enriching a payload fuses many expressions into one
generated method per stage.  The JVM does not JIT-compile methods above
8000 bytes of bytecode, so such a stage would run interpreted, several times
slower.  Either setting below avoids that: the first makes Spark fall back
to per-operator generated code (each piece small enough to compile) when a
fused method would be too large; the second lets the JVM compile large
methods anyway (it must be set when the JVMs start).
"""

from __future__ import annotations

RECOMMENDED_SQL_SETTINGS = {
    # Keep generated methods within the JVM's JIT limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Re-plan at runtime: coalesce small shuffle partitions, split skewed ones.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Publish dates and hours are UTC; the jobs never depend on this zone,
    # but displayed timestamps then read in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Large streaming state (de-duplication, window aggregates) on disk.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

RECOMMENDED_JVM_OPTIONS = "-XX:-DontCompileHugeMethods"
