"""Column expressions over named columns. All use Spark SQL built-ins and run in the JVM.

Frequently used expressions are written as SQL strings: every ``Column`` operator costs several JVM
calls, which adds seconds to a wide plan, whereas a SQL string is parsed in a single call.
"""
