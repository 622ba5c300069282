"""Prompt formats for training, evaluation and serving."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from briefsmith.functions.text import strip

# Section headers of a training example.
SYSTEM_HEADER = "### System:"
INSTRUCTION_HEADER = "### Instruction:"
RESPONSE_HEADER = "### Response:"

# Placeholders in an instruction template.
CONTEXT_MARK = "[Context]"
CATEGORY_MARK = "[Category]"

# Header for the retrieved passages in a serving prompt.
CONTEXT_HEADER = "[Context — retrieved from knowledge base]:"

# Response prefix that indicates a failed model call.
ERROR_MARK = "ERROR:"


def fill_instruction(
    template: Column | str, context: Column | str, category: Column | str
) -> Column:
    """Substitute the review excerpt, then the category, into an instruction template."""
    with_context = F.replace(template, F.lit(CONTEXT_MARK), context)
    return F.replace(with_context, F.lit(CATEGORY_MARK), category)


def training_example(
    persona: str, instruction: Column | str, response: Column | str
) -> Column:
    """Format an instruction-tuning example with persona, instruction and response sections."""
    return F.concat(
        F.lit(f"{SYSTEM_HEADER}\n{persona}\n\n{INSTRUCTION_HEADER}\n"),
        instruction,
        F.lit(f"\n\n{RESPONSE_HEADER}\n"),
        response,
    )


def evaluation_prompt(question: Column | str) -> Column:
    """Build a completion prompt for a question in the training format, without a persona."""
    return F.concat(
        F.lit(f"{INSTRUCTION_HEADER}\n"), question, F.lit(f"\n\n{RESPONSE_HEADER}\n")
    )


def serving_prompt(persona: str, question: Column | str, context: Column) -> Column:
    """Build the chat prompt for a question, with a context block unless the context is empty."""
    context_block = F.concat(F.lit(f"\n{CONTEXT_HEADER}\n"), context, F.lit("\n\n"))
    return F.concat(
        F.lit(f"<|system|>{persona}\n<|user|>"),
        question,
        F.lit("\n"),
        F.when(context != "", context_block).otherwise(""),
        F.lit("<|assistant|>"),
    )


def deduplicate_passages(passages: Column) -> Column:
    """Deduplicate an array of passages by `chunk`, keeping the first occurrence."""
    return F.filter(
        passages,
        lambda passage, index: F.array_position(passages["chunk"], passage["chunk"])
        == index + 1,
    )


def format_cited_context(passages: Column | str) -> Column:
    """Concatenate an array of passages, prefixing each `chunk` with its `source` citation."""
    cited_passages = F.transform(
        passages,
        lambda passage: F.concat(
            F.lit("[Source: "), passage["source"], F.lit("]\n"), passage["chunk"]
        ),
    )
    return F.array_join(cited_passages, "\n\n")


def extract_response(text: Column | str) -> Column:
    """Return the text after the last response header, or the full text if there is none."""
    return F.substring_index(text, RESPONSE_HEADER, -1)


def lead(text: Column | str) -> Column:
    """Return the text before the first response header, or the full text if there is none."""
    return F.substring_index(text, RESPONSE_HEADER, 1)


def reply(decoded: Column | str) -> Column:
    """Strip the echoed prompt and surrounding whitespace from decoded model output."""
    return strip(extract_response(decoded))
