"""Registers the JVM geometry UDFs in a Spark session.

The Java sources in ``java/`` call JTS, which ships with Spark. They are precompiled into
``geometry.jar`` so that no JDK is needed at run time. After editing them, rebuild the jar with
``python -m landledger.functions.jvm``; until then each process compiles its own copy.
"""

from __future__ import annotations

import hashlib
import subprocess
import tempfile
import zipfile
from functools import cache
from pathlib import Path

import pyspark
from pyspark.sql import SparkSession

SOURCES = sorted((Path(__file__).parent / "java").glob("*.java"))
PACKAGED_JAR = Path(__file__).parent / "geometry.jar"
_DIGEST_ENTRY = "META-INF/sources.sha256"

_registered_sessions: set[str] = set()


def register(spark: SparkSession) -> None:
    """Make the ``shape_*`` SQL functions available in ``spark`` and on its executors."""
    session = spark._jsparkSession
    if session.sessionUUID() in _registered_sessions:
        return
    jar = _get_or_build_jar().resolve().as_uri()
    # Add the jar to the SparkContext, not the session, so cloned streaming sessions also see it.
    spark.sparkContext._jsc.addJar(jar)
    loader = session.sharedState().jarClassLoader()
    loader.addURL(spark._jvm.java.net.URL(jar))
    loader.loadClass("landledger.Registry").newInstance().register(session.udf())
    _registered_sessions.add(session.sessionUUID())


def build_jar(target: Path) -> Path:
    """Compile the Java sources into ``target``. The build is byte-for-byte reproducible."""
    spark_jars = Path(pyspark.__file__).parent / "jars" / "*"
    with tempfile.TemporaryDirectory() as classes_dir:
        options = [
            "--release",
            "17",
            "-proc:none",
            "-cp",
            spark_jars,
            "-d",
            classes_dir,
        ]
        subprocess.run(["javac", *options, *SOURCES], check=True)
        with zipfile.ZipFile(target, "w") as jar:
            jar.writestr(zipfile.ZipInfo(_DIGEST_ENTRY), _sources_digest())
            for file in sorted(Path(classes_dir).rglob("*.class")):
                entry = zipfile.ZipInfo(file.relative_to(classes_dir).as_posix())
                jar.writestr(entry, file.read_bytes())
    return target


def is_current(jar: Path) -> bool:
    """Check whether ``jar`` was built from the current Java sources."""
    if not zipfile.is_zipfile(jar):
        return False
    with zipfile.ZipFile(jar) as archive:
        return archive.read(_DIGEST_ENTRY).decode() == _sources_digest()


@cache
def _get_or_build_jar() -> Path:
    if is_current(PACKAGED_JAR):
        return PACKAGED_JAR
    return build_jar(
        Path(tempfile.mkdtemp(prefix="landledger-build-")) / PACKAGED_JAR.name
    )


def _sources_digest() -> str:
    return hashlib.sha256(
        b"".join(source.read_bytes() for source in SOURCES)
    ).hexdigest()


if __name__ == "__main__":
    print(build_jar(PACKAGED_JAR))
