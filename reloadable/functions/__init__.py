"""Column expressions for dates, money, keys, audit timestamps and JSON. All run inside the JVM."""
