"""Customer linkage through shared addresses, joint accounts and duplicate registrations."""
