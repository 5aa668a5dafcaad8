"""SparkSession setup for the CLI, plus configuration and memory helpers for any session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager, suppress

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Response bodies compress about 10x, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    # Duplicate keys are valid JSON; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # A report exceeds the default 100-class cache, so streaming would recompile every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str = "fleetledger") -> SparkSession:
    """Return the active session, or create one. Master and resources come from ``spark-submit``."""
    return (
        SparkSession.getActiveSession()
        or SparkSession.builder.appName(app_name).config(map=SETTINGS).getOrCreate()
    )


def apply_session_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Like :func:`default_settings`, but permanent, for results the caller evaluates lazily."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    with ExitStack() as stack:
        for key, value in settings.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
                stack.callback(spark.conf.unset, key)
        yield


def release_idle_memory(spark: SparkSession) -> None:
    """Release driver JVM memory left over from completed jobs back to the operating system.

    Spark only cleans up their broadcasts, including on executors, after a driver garbage
    collection. The native memory used to compile their plans is off-heap and is held until trimmed.
    """
    jvm = spark._jvm
    jvm.java.lang.System.gc()
    # Not every JVM supports this command, and Py4J can only invoke it via the public interface.
    with suppress(Py4JError):
        methods = jvm.java.lang.Class.forName(
            "javax.management.MBeanServer"
        ).getMethods()
        invoke_method = next(
            method for method in methods if method.getName() == "invoke"
        )
        invoke_args = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, 4)
        invoke_args[0] = jvm.javax.management.ObjectName(
            "com.sun.management:type=DiagnosticCommand"
        )
        invoke_args[1] = "systemTrimNativeHeap"
        invoke_method.invoke(
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(),
            invoke_args,
        )
