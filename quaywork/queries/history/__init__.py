"""Loading and maintaining the transaction history."""
