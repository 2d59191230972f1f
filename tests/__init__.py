import os

# Starting the JVM forks this process, after which a multithreaded OpenBLAS can deadlock.
os.environ.setdefault("OPENBLAS_NUM_THREADS", "1")
