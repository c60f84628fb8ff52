"""Read-only SQL access to the marts, with query limits and audit logging."""
