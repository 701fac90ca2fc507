"""Java UDFs compiled at runtime with Janino, which ships with Spark, so no build step is needed."""

from __future__ import annotations

from importlib import resources

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import call_udf

from pictolex.runtime import distribute_archive


def compile_class(spark: SparkSession, name: str) -> JavaObject:
    """Compile this package's ``<name>.java``, distribute it to the executors and return the loaded class."""
    compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(resources.files(__package__).joinpath(f"{name}.java").read_text())
    class_files = {
        f"{class_name.replace('.', '/')}.class": bytes(bytecode)
        for class_name, bytecode in compiler.getBytecodes().items()
    }
    spark.sql(f"ADD JAR '{distribute_archive(spark, 'jar', class_files)}'")
    return compiler.getClassLoader().loadClass(f"pictolex.{name}")


def call_java_udf(
    spark: SparkSession,
    name: str,
    java_udf: JavaObject,
    return_type: str,
    argument: Column | str,
) -> Column:
    """Register a ``UDF1`` instance as ``name`` and call it on ``argument``."""
    # Register an instance because ``registerJavaFunction`` needs a generic signature, which Janino does not emit.
    spark._jsparkSession.udf().register(
        name,
        java_udf,
        spark._jvm.org.apache.spark.sql.types.DataType.fromDDL(return_type),
    )
    return call_udf(name, argument)
