"""Column expressions. All of them run inside the JVM and give the same result with ANSI mode on or off."""
