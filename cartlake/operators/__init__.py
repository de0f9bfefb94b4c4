"""Generic DataFrame operators. They contain no business logic and are resilient to data skew from hot keys."""
