"""Writers: keyed profile tables, cell tables, partitioned tables and JDBC."""
